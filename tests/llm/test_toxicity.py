import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import jobs, toxicity
from riskloom.llm.corpus import held_out
from riskloom.llm.toxicity import cross_validated_scores, fit_toxicity, score_toxicity
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    conflicting_columns_preserved,
    with_conflicting_columns,
)

# Synthetic toxic word, made up for these tests.
TOXIC_WORD = "zorgblatz"


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, toxic int")


def test_ngram_hashes_are_independent_of_adjacent_rows_and_chunk_size(monkeypatch):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [generate_text(20, 0)]
    per_text_buckets = [
        toxicity._hash_ngrams(pa.array([text]))[1].tolist() for text in texts
    ]
    padded = f" {texts[-1]} "
    assert len(per_text_buckets[-1]) == len(
        {
            padded[i : i + n]
            for n in toxicity.NGRAM_ORDERS
            for i in range(len(padded) - n + 1)
        }
    )
    monkeypatch.setattr(toxicity, "_CHARACTERS_AT_ONCE", 5)
    row_indices, buckets = toxicity._hash_ngrams(pa.array(texts))
    assert [
        buckets[row_indices == i].tolist() for i in range(len(texts))
    ] == per_text_buckets


def test_learns_toxic_word_and_detects_it_at_end_of_long_text(spark):
    texts = [generate_text(30, n) + f" {TOXIC_WORD}." * (n % 4 == 0) for n in range(80)]
    labels = [(n, int(n % 4 == 0)) for n in range(80)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (0, texts[0])])
    )
    model = fit_toxicity(docs, make_labels_df(spark, labels))

    rows, buckets = toxicity._hash_ngrams(pa.array(texts))
    rates = [
        np.mean(buckets[(rows % 4 == 0) == label] == model.features.buckets[0])
        + 2 / len(rows)
        for label in (0, 1)
    ]
    assert model.features.ratios[0] == pytest.approx(np.log(rates[1] / rates[0]))

    long_text = generate_text(100_000, 500)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"{long_text} {TOXIC_WORD.upper()}!"),
        (None, TOXIC_WORD),
        (None, TOXIC_WORD),
    ]
    scored = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    actual = to_sorted_tuples(scored, "doc_id", "score")
    assert [doc_id for doc_id, score in actual if score >= 0.5] == [None, None, 21]
    assert (
        len(actual) == len(rows)
        and all(0 < score < 1 for _, score in actual)
        and conflicting_columns_preserved(scored, "score")
    )
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("marks", "score"),
    [
        ([], 1 / 3),
        ([(0, 0), (4, 0)], 1 / 7),
        ([(4, 1)], 0.6),
        ([(0, 0), (1, 1)], 3 / 7),
    ],
)
def test_too_few_labels_yield_constant_score(spark, marks, score):
    docs = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    assert fit_toxicity(docs, make_labels_df(spark, marks)).predict(
        pa.array(["", "anything"])
    ) == pytest.approx(score)


def test_cross_validation_gives_one_out_of_fold_score_per_text(spark):
    texts = [generate_text(12, n % 60) + f" {TOXIC_WORD}" * (n % 2) for n in range(90)]
    docs = make_documents_df(spark, enumerate(texts))
    labels = [(n, n % 2) for n in range(90)]
    scored = to_sorted_tuples(
        cross_validated_scores(docs, make_labels_df(spark, labels), folds=2, penalty=1),
        "text",
        "fold",
        "score",
    )
    assert [text for text, *_ in scored] == sorted(set(texts))
    first_fold_scores = {text: score for text, fold, score in scored if fold == 0}
    model = fit_toxicity(
        docs,
        make_labels_df(
            spark,
            [
                label_row
                for label_row in labels
                if texts[label_row[0]] not in first_fold_scores
            ],
        ),
        penalty=1,
    )
    assert list(first_fold_scores.values()) == pytest.approx(
        model.predict(pa.array(list(first_fold_scores)))
    )


def test_held_out_accuracy(spark, large):
    predictions = jobs.toxicity_scores(spark, large).join(
        spark.read.parquet(f"{large}/labels.parquet"), "doc_id"
    )
    positive_rates = dict(
        predictions.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.015


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, medium, tmp_path
):
    docs, labels = (
        spark.read.parquet(f"{medium}/{name}.parquet")
        for name in ("documents", "labels")
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels = labels.withColumn(
        "toxic", F.col("toxic").bitwiseXOR(held_out().cast("int"))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        jobs.toxicity_scores(spark, str(tmp_path)), jobs.toxicity_scores(spark, medium)
    )


def test_features_optimum_and_scores_match_reference(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FIRST_WORKING_SET", 2)
    monkeypatch.setattr(toxicity, "EXAMPLES_PER_TASK", 60)

    def reference_hash_ngrams(text: str) -> set[int]:
        padded = re.sub(r"[\t-\r.,;:!?\"()\[\]]", " ", f" {text.lower()} ")
        bucket_ids = set()
        for ngram in (
            padded[i : i + n]
            for n in toxicity.NGRAM_ORDERS
            for i in range(len(padded) - n + 1)
        ):
            hash_value = 0
            for char in ngram:
                hash_value = (
                    ((hash_value ^ hash_value >> 15) + ord(char)) * 0x9E3779B1 % 2**32
                )
            bucket_ids.add(hash_value >> 10)
        return bucket_ids

    labels = np.arange(150) % 3 == 0
    texts = [
        f"{generate_text(6, n)} {TOXIC_WORD * (int(label) ^ (n % 13 == 0))}, {generate_text(1, n % 6)}"
        for n, label in enumerate(labels)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    model = fit_toxicity(docs, make_labels_df(spark, list(enumerate(map(int, labels)))))

    per_text_buckets = list(map(reference_hash_ngrams, texts))
    buckets = np.array(sorted(set().union(*per_text_buckets)))
    is_present = np.array(
        [np.isin(buckets, list(text_buckets)) for text_buckets in per_text_buckets]
    )
    counts = np.array([is_present[~labels].sum(axis=0), is_present[labels].sum(axis=0)])
    class_sizes = np.bincount(labels)[:, None]
    clean_freqs, toxic_freqs = (
        counts / counts.sum(axis=1, keepdims=True) + 2 / counts.sum()
    )
    doc_freqs = is_present.mean(axis=0)
    observed = np.array([counts, class_sizes - counts])
    expected = np.array([class_sizes * doc_freqs, class_sizes * (1 - doc_freqs)])
    g_statistic = 2 * (
        observed
        * np.log(np.where(observed > 0, observed / np.maximum(expected, 1e-300), 1))
    ).sum(axis=(0, 1))
    is_selected = (np.abs(np.log(toxic_freqs / clean_freqs)) >= 1) & (
        g_statistic >= 6.63
    )
    assert list(model.features.buckets) == list(buckets[is_selected])

    features = (is_present * np.log(toxic_freqs / clean_freqs))[:, is_selected]
    weights = model.coefficients
    scores = 1 / (1 + np.exp(-model.intercept - features @ weights))
    assert [
        score
        for _, score in to_sorted_tuples(score_toxicity(docs, model), "doc_id", "score")
    ] == pytest.approx(scores)
    residuals = (scores - labels) / (2 * class_sizes[labels.astype(int), 0])
    gradient = residuals @ features + 0.9 * 4 / 150 * weights
    l1_penalty = 0.1 * 4 / 150
    kkt_violations = np.where(
        weights != 0,
        gradient + l1_penalty * np.sign(weights),
        np.maximum(np.abs(gradient) - l1_penalty, 0),
    )
    assert residuals.sum() == pytest.approx(
        0, abs=1e-3
    ) and kkt_violations == pytest.approx(0, abs=1e-3)
