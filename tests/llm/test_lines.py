from random import Random

import duckdb
import numpy as np
import pytest

from riskloom.definitions import render_sql_definition
from riskloom.llm import jobs
from riskloom.llm.cuckoo import CuckooFilter, FilterFullError
from riskloom.llm.lines import LineIndex, drop_duplicate_lines
from riskloom.sources.outputs import JsonDocument
from tests.compare import assert_same_rows, count_parquet_rows, to_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    conflicting_columns_preserved,
    with_conflicting_columns,
)

FOOTER = "All rights reserved"


def run_shared_lines_sql(path_glob: str):
    with duckdb.connect() as connection:
        connection.read_parquet(path_glob).create_view("documents")
        return connection.sql(render_sql_definition("shared_lines")).to_arrow_table()


def test_cuckoo_filter_removes_only_deleted_keys():
    retained_keys, deleted_keys, absent_keys = np.random.default_rng(0).integers(
        -(2**63), 2**63, (3, 14_000)
    )
    colliding_keys = retained_keys[:50] ^ 1 << 31
    cuckoo = (
        CuckooFilter.holding(retained_keys).insert(deleted_keys).insert(colliding_keys)
    )
    assert np.mean(cuckoo.slots != 0) > 0.85 and cuckoo.contains(deleted_keys).all()
    with pytest.raises(FilterFullError):
        cuckoo.insert(absent_keys)
    cuckoo = CuckooFilter(cuckoo.to_bytes()).delete(deleted_keys).delete(colliding_keys)
    assert cuckoo.contains(retained_keys).all() and np.count_nonzero(
        cuckoo.slots
    ) == len(retained_keys)
    assert cuckoo.contains(np.append(deleted_keys, absent_keys)).mean() < 0.001


def test_job_matches_reference_sql(spark, medium):
    assert_same_rows(
        jobs.shared_lines(spark, medium),
        run_shared_lines_sql(f"{medium}/documents.parquet"),
    )


def test_edge_case_lines_match_reference_sql(spark, tmp_path, like_a_cluster):
    lines = [
        "ninechars",
        "ten chars!",
        "é" * 9,
        "é" * 10,
        "É" * 10,
        f" {FOOTER}",
        generate_text(30_000, 1),
    ]
    variants = ["\n".join(lines), f" \t{FOOTER.upper()}\r\n\n{FOOTER}\n", *lines]
    variants += [*[FOOTER] * 300, "only here, twice\n" * 2]
    make_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, *variants, *EDGE_CASE_TEXTS], -5)
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        jobs.shared_lines(spark, str(tmp_path)),
        run_shared_lines_sql(f"{tmp_path}/documents.parquet/*.parquet"),
    )


def test_handles_duplicate_and_null_ids(spark):
    rows = [(1, FOOTER), (1, FOOTER), (2, None), (2, f"own\n{FOOTER}"), (None, FOOTER)]
    result_df = drop_duplicate_lines(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert to_sorted_tuples(result_df, "doc_id", "kept_text", "n_dropped") == [
        (None, FOOTER, 0),
        (1, FOOTER, 0),
        (2, "own", 1),
    ]
    assert (
        conflicting_columns_preserved(result_df, "kept_text", "n_lines", "n_dropped")
        and drop_duplicate_lines(make_documents_df(spark, [])).isEmpty()
    )


def test_delete_reverts_insert(spark, tmp_path):
    shared_body = "\n".join(generate_text(5, seed) for seed in range(400))
    texts = {5: f"{FOOTER}\n{shared_body}", 7: FOOTER, 2: f"{shared_body}\n{FOOTER}"}

    def make_docs(*ids):
        return make_documents_df(spark, [(doc_id, texts[doc_id]) for doc_id in ids])

    def summarize_index(index, *ids):
        n_fingerprints = sum(
            np.count_nonzero(CuckooFilter(row.cuckoo).slots)
            for row in index.filters.collect()
        )
        return (
            dict(
                to_sorted_tuples(
                    index.deduplicate(make_docs(*ids)), "doc_id", "n_dropped"
                )
            ),
            n_fingerprints,
        )

    initial_index = LineIndex.of(make_docs(5, 7), shards=2)
    initial_index.insert(make_docs(2, 7)).save(f"{tmp_path}/index")
    after_insert = LineIndex.load(spark, f"{tmp_path}/index")
    assert summarize_index(after_insert, 2, 5, 7) == ({2: 0, 5: 401, 7: 1}, 401)
    assert set(to_sorted_tuples(after_insert.counts, "holders", "owner")) == {
        (2, 2),
        (3, 2),
    }
    after_delete = after_insert.delete(
        spark.createDataFrame([(2,), (2,), (99,), (None,)], "doc_id long")
    )
    assert (
        summarize_index(after_delete, 5, 7)
        == summarize_index(initial_index, 5, 7)
        == ({5: 0, 7: 1}, 1)
    )
    assert to_sorted_tuples(after_delete.counts) == to_sorted_tuples(
        initial_index.counts
    )


def test_incremental_update_writes_only_affected_shards_and_matches_rebuild(
    spark, tmp_path, monkeypatch
):
    texts = {
        doc_id: f"{generate_text(5, doc_id // 2)}\n{generate_text(5, 1_000 + doc_id)}"
        for doc_id in range(600)
    }
    LineIndex.of(make_documents_df(spark, texts.items()), shards=64).save(str(tmp_path))
    (base_layer,) = tmp_path.glob("layer-*")

    # Document 0 stops sharing a line with document 1 and duplicates a previously unique line. Document 20 is deleted.
    texts[0] = generate_text(5, 1_007)
    del texts[20]
    updated_index = LineIndex.load(spark, str(tmp_path)).insert(
        make_documents_df(spark, [(0, texts[0])])
    )
    updated_index = updated_index.delete(spark.createDataFrame([(20,)], "doc_id long"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(JsonDocument, "write", lambda *_: 1 / 0)
        updated_index.save(str(tmp_path))
    assert (
        LineIndex.load(spark, str(tmp_path)).counts.count()
        == count_parquet_rows(base_layer / "counts")
        == 300
    )

    existing_layers = set(tmp_path.glob("layer-*"))
    updated_index.save(str(tmp_path))
    new_layers = set(tmp_path.glob("layer-*")) - existing_layers
    assert (
        len(new_layers) == 2
        and sum(count_parquet_rows(layer / "filters") for layer in new_layers) <= 3
    )
    assert (
        sum(map(count_parquet_rows, new_layers)) < count_parquet_rows(base_layer) / 30
    )

    docs_df = make_documents_df(spark, texts.items())
    reloaded_index = LineIndex.load(spark, str(tmp_path))
    rebuilt_index = LineIndex.of(docs_df, shards=64)
    for index in (reloaded_index, reloaded_index.compacted()):
        assert to_sorted_tuples(index.references) == to_sorted_tuples(
            rebuilt_index.references
        ) and to_sorted_tuples(index.counts) == to_sorted_tuples(rebuilt_index.counts)
    assert to_sorted_tuples(reloaded_index.deduplicate(docs_df)) == to_sorted_tuples(
        rebuilt_index.deduplicate(docs_df)
    )


def test_random_lines_match_sequential_deduplication_in_id_order(spark):
    rng = Random(2)
    lines = [
        FOOTER,
        f" {FOOTER.upper()}\t\r",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "éééééééééé",
        "ééééééééé",
        "",
    ]
    lines += [generate_text(4, seed) for seed in range(60)]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=5))
        for doc_id in rng.sample(range(-500, 500), 80)
    }
    seen, expected = set(), []
    for doc_id, text in sorted(texts.items()):
        keys = [line.encode().strip().lower().decode() for line in text.split("\n")]
        kept_lines = [
            line
            for line, key in zip(text.split("\n"), keys)
            if len(key) < 10 or key not in seen
        ]
        expected.append((doc_id, 5, 5 - len(kept_lines), "\n".join(kept_lines)))
        seen.update(keys)
    deduplicated_df = drop_duplicate_lines(make_documents_df(spark, texts.items()))
    assert (
        to_sorted_tuples(deduplicated_df, "doc_id", "n_lines", "n_dropped", "kept_text")
        == expected
    )
