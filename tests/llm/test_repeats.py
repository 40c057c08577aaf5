import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.llm import jobs, suffix_index
from riskloom.llm.repeats import remove_repeats, remove_matched_repeats
from riskloom.llm.suffix_index import SuffixIndex, minimizer_offsets
from tests.compare import to_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    load_document_texts,
    conflicting_columns_preserved,
    with_conflicting_columns,
)


def reference_remove_repeats(
    texts: dict[int, str | None], length: int = 100
) -> list[tuple]:
    """Compute (doc_id, spans, kept) by brute force, tracking every previously seen byte window in a set."""
    seen, results = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                kept_bytes,
            )
        )
    return results


def generate_overlapping_texts(count: int) -> dict[int, str]:
    """Generate texts by concatenating overlapping excerpts of a few passages, keyed by random IDs."""
    rng = Random(6)
    passages = [generate_text(70, seed) for seed in range(3)] + ["ab" * 200]

    def sample_excerpt() -> str:
        start = rng.randrange(250)
        excerpt = rng.choice(passages)[start : start + rng.randint(20, 160)]
        return excerpt + generate_text(rng.randrange(3), rng.random())

    return {
        doc_id: "".join(sample_excerpt() for _ in range(4))
        for doc_id in rng.sample(range(-500, 500), count)
    }


def test_minimizer_depends_only_on_window_contents(monkeypatch):
    data = np.frombuffer((generate_text(400, 7) + "-" * 150).encode(), np.uint8)
    per_window_offsets = [
        minimizer_offsets(data[start : start + 100], 100, 32)[0]
        for start in range(len(data) - 99)
    ]
    monkeypatch.setattr(suffix_index, "_WINDOWS_AT_ONCE", 50)
    assert (
        minimizer_offsets(data, 100, 32).tolist() == per_window_offsets
        and max(per_window_offsets) <= 68
    )
    assert (
        len({start + offset for start, offset in enumerate(per_window_offsets[:2_000])})
        < 2_000 / 25
    )


@pytest.mark.parametrize(("length", "stretches_per_bucket"), [(100, 1_000), (40, 3)])
def test_overlapping_passages_match_brute_force(
    spark, like_a_cluster, configure, length, stretches_per_bucket
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    texts = generate_overlapping_texts(60)
    result = remove_repeats(
        make_documents_df(spark, texts.items()),
        length,
        stretches_per_bucket=stretches_per_bucket,
    )
    assert to_sorted_tuples(
        result, "doc_id", "spans", "kept"
    ) == reference_remove_repeats(texts, length)


def test_skewed_buckets_at_shared_passage_boundaries_match_brute_force(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    texts = {
        doc_id: f"{generate_text(25, doc_id)} {generate_text(40, -1)} {generate_text(25, 1_000 + doc_id)}"
        for doc_id in range(2, 300)
    }
    result = remove_repeats(
        make_documents_df(spark, texts.items()), batches=1, stretches_per_bucket=20
    )
    assert to_sorted_tuples(
        result, "doc_id", "spans", "kept"
    ) == reference_remove_repeats(texts)


def test_edge_case_rows_and_length_threshold(spark):
    passage = generate_text(40, 8).replace("ñ", "n").replace("é", "e")
    long_text = generate_text(30_000, 9)
    edge_cases = [
        passage,
        f"<{passage[:99]}>",
        f"[{passage[:100]}]",
        passage[:60],
        passage[60:130],
        long_text,
        long_text + long_text,
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *edge_cases])) | {
        -(2**63): "y" * 101,
        2**63 - 1: "y" * 100,
    }
    rows = [
        *texts.items(),
        (len(EDGE_CASE_TEXTS), passage),
        (len(EDGE_CASE_TEXTS), None),
        (None, passage),
    ]
    result = remove_repeats(
        with_conflicting_columns(make_documents_df(spark, rows)), batches=1
    )
    assert to_sorted_tuples(result, "doc_id", "spans", "kept") == [
        (None, [], passage.encode()),
        *reference_remove_repeats(texts),
    ]
    assert (
        conflicting_columns_preserved(result, "spans", "kept")
        and remove_repeats(make_documents_df(spark, [])).isEmpty()
    )


def test_index_levels_are_compacted_and_persist_across_restarts(
    spark, tmp_path, capsys
):
    texts = sorted(generate_overlapping_texts(25).items())
    level_sizes = []
    for start in range(0, 25, 5):
        index = SuffixIndex(spark, str(tmp_path), shards=3)
        matches = index.add(make_documents_df(spark, texts[start : start + 5]))
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    last_batch = to_sorted_tuples(
        remove_matched_repeats(make_documents_df(spark, texts), matches, index.length),
        "doc_id",
        "spans",
        "kept",
    )[-5:]
    assert last_batch == reference_remove_repeats(dict(texts))[-5:]

    shards = list(tmp_path.glob("level-*/*.parquet"))
    prefixes_by_shard = [pq.read_table(shard)["prefix"].to_pylist() for shard in shards]
    assert len(shards) == 2 * 3 and all(
        prefixes == sorted(prefixes) for prefixes in prefixes_by_shard
    )
    index._merge_scan(shards[0].parent.name).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_job_matches_brute_force(spark, small):
    texts = load_document_texts(small)
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            byte_lengths[doc_id],
            byte_lengths[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
            spans,
        )
        for doc_id, spans, kept_bytes in reference_remove_repeats(texts)
    ]
    assert to_sorted_tuples(jobs.repeated_passages(spark, small)) == expected
