import re
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from riskloom.llm import sketches
from riskloom.llm.sketches import sketch, with_sketch
from tests.compare import to_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    conflicting_columns_preserved,
    with_conflicting_columns,
)


def reference_sketch(text: str | None, scale: int) -> list[int]:
    tokens, hashes = [], set()
    for word in re.findall(r"\S+", (text or "").lower(), re.ASCII):
        tokens += (
            [word[i : i + 6] for i in range(len(word) - 5)]
            if len(word) > 32
            else [word]
        )
    for start in range(max(len(tokens) - 4, bool(tokens))):
        hash_value = 42
        for token in tokens[start : start + 5]:
            hash_value = xxhash.xxh64_intdigest(token.encode(), hash_value)
        hashes.add(hash_value >> 1)
    return sorted(hash_value for hash_value in hashes if hash_value < 2**63 / scale)


@pytest.mark.parametrize("scale", [1, 8])
def test_sketch_keeps_all_hashes_below_threshold_without_python_udfs(
    spark, capsys, scale
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(50_000, 1), "again and " * 40]),
        (4, "x"),
        (None, "no id"),
    ]
    result = with_sketch(
        with_conflicting_columns(make_documents_df(spark, rows)), scale
    )
    actual = result.collect()
    assert len(actual) == len(rows) and all(
        row.sketch == reference_sketch(row.text, scale) for row in actual
    )
    assert (
        conflicting_columns_preserved(result, "sketch")
        and with_sketch(make_documents_df(spark, [])).isEmpty()
    )
    result.explain()
    assert "Python" not in capsys.readouterr().out


def test_containment_detects_short_text_in_long_text(spark):
    shared_text = generate_text(600, 2)
    unique_text = generate_text(600, 3)
    texts = {
        "part": shared_text,
        "half": f"{shared_text} {unique_text}",
        "whole": f"{generate_text(80_000, 4)} {shared_text}",
        "none": "",
    }
    columns = [
        *(sketch(F.col(name)).alias(name) for name in texts),
        sketch(F.col("half"), 32).alias("coarse"),
    ]
    sketches_df = spark.createDataFrame([tuple(texts.values())], list(texts)).select(
        columns
    )
    part, half, whole, empty, coarse = map(F.col, sketches_df.columns)
    result = sketches_df.select(
        sketches.containment(part, whole),
        sketches.containment(half, sketches.merge(half, whole)),
        sketches.containment(empty, whole),
        sketches.downsample_sketch(half, 32) == coarse,
        sketches.jaccard_similarity(part, whole) < 0.02,
        sketches.containment(half, whole),
    )
    assert tuple(result.first()) == (
        1,
        1,
        None,
        True,
        True,
        pytest.approx(0.5, abs=0.1),
    )


def test_containment_in_merged_corpus(spark):
    first = generate_text(400, 5)
    second = generate_text(400, 6)
    merged = sketches.merge_sketches(
        with_sketch(make_documents_df(spark, enumerate([first, first, second, None])))
    )
    queries = with_sketch(
        make_documents_df(
            spark, enumerate([f"{first} {second}", generate_text(400, 7), None])
        )
    )
    actual = to_sorted_tuples(sketches.containment_in_corpus(queries, merged))
    assert actual == [(0, pytest.approx(1, abs=0.04)), (1, 0), (2, None)]


def test_null_safe_containment_matches_reference_and_handles_text_without_spaces(spark):
    def reference_containment(left_text: str, right_text: str) -> float:
        left_hashes, right_hashes = (
            set(reference_sketch(text, sketches.SCALE))
            for text in (left_text, right_text)
        )
        return (
            len(left_hashes & right_hashes) / len(left_hashes)
            if left_hashes
            else float(left_text == right_text)
        )

    unspaced_text = "".join(Random(0).choices("日本語文字列漢𠮷🙂", k=3_000))
    texts = [
        unspaced_text,
        f"{unspaced_text[:1_500]}改{unspaced_text[1_501:]}",
        "",
        "x",
        generate_text(300, 8),
        generate_text(600, 8),
    ]
    pairs = spark.createDataFrame(
        [(text, other) for text in texts for other in texts],
        "text string, other string",
    )
    left_cols, right_cols = (
        (F.col(name), sketch(F.col(name))) for name in pairs.columns
    )
    same_fingerprint = sketches.fingerprint(*left_cols) == sketches.fingerprint(
        *right_cols
    )
    for text, other_text, containment, is_same in pairs.select(
        "*", sketches.null_safe_containment(*left_cols, *right_cols), same_fingerprint
    ).collect():
        assert (containment, is_same) == (
            reference_containment(text, other_text),
            text == other_text,
        )
    assert (
        0.98 < reference_containment(*texts[:2])
        and len(reference_sketch(unspaced_text, sketches.SCALE)) > 300
    )
