from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from riskloom.llm.simhash import compute_simhash
from riskloom.llm.storage import materialize
from riskloom.workspace import get_shared_folder
from tests.compare import to_sorted_tuples
from tests.llm.test_simhash import brute_force_duplicate_groups
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, medium, vocabulary):
    edge_case_df = make_documents_df(
        spark,
        [
            *enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, 1)], 5_000),
            (5_004, "x"),
            (None, "no id"),
        ],
    )
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{medium}/documents.parquet").unionByName(
            edge_case_df, True
        )
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], medium)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    raw, non_toxic, line_deduped, doc_deduped, sampled = (
        to_sorted_tuples(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    labels = dict(
        to_sorted_tuples(
            spark.read.parquet(f"{medium}/labels.parquet"), "doc_id", "toxic"
        )
    )
    rejected_by_label = Counter(
        labels.get(doc_id) for doc_id in dict(raw).keys() - dict(non_toxic).keys()
    )
    assert (
        rejected_by_label[1] >= 0.75 * sum(labels.values())
        and rejected_by_label[0] <= 5
        and set(non_toxic) <= set(raw)
    )

    def count_long_lines(rows) -> Counter:
        keys_per_doc = (
            {line.strip().lower() for line in (text or "").encode().split(b"\n")}
            for _, text in rows
        )
        return Counter(key for keys in keys_per_doc for key in keys if len(key) >= 40)

    assert (
        count_long_lines(line_deduped)
        == dict.fromkeys(count_long_lines(non_toxic), 1)
        != count_long_lines(non_toxic)
    )
    assert (
        dict(line_deduped).keys() == dict(non_toxic).keys()
        and stage_dfs[2].filter("NOT n_chars <=> length(text)").isEmpty()
    )

    groups = brute_force_duplicate_groups(
        {
            doc_id: compute_simhash((text or "").encode())
            for doc_id, text in line_deduped
            if doc_id is not None
        }
    )
    assert (
        doc_deduped
        == [
            (doc_id, text)
            for doc_id, text in line_deduped
            if doc_id is None or groups[doc_id] == doc_id
        ]
        != line_deduped
    )

    tokenizer = vocabulary.library()
    tokens = {doc_id: tokenizer.encode(text or "") for doc_id, text in doc_deduped}
    assert set(sampled) < set(doc_deduped)
    assert sum(len(tokens[doc_id]) for doc_id, _ in sampled) == pytest.approx(
        0.8 * sum(map(len, tokens.values())), rel=0.12
    )
    assert to_sorted_tuples(stage_dfs[-1], "doc_id", "token_ids") == [
        (doc_id, tokens[doc_id]) for doc_id, _ in sampled
    ]
    assert to_sorted_tuples(stage_dfs[-1], "doc_id", "lossless") == [
        (doc_id, "▁" not in (text or "")) for doc_id, text in sampled
    ]


def test_empty_corpus_gives_empty_result_and_cleans_up_intermediates(
    spark, small, tmp_path
):
    existing_paths = set((shared_dir := Path(get_shared_folder(spark))).iterdir())
    for name in ("documents", "labels"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "token_ids" in result_df.columns
    assert [
        folder.name.partition("-")[0]
        for folder in set(shared_dir.iterdir()) - existing_paths
    ] == ["sentencepiece"]
