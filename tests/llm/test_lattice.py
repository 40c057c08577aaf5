"""Test token counting, language identification and their lattice algorithms against reference implementations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.domain import InputError
from riskloom.llm import jobs
from riskloom.llm.corpus import held_out
from riskloom.llm.language import fit_languages, identify_languages
from riskloom.llm.lattice import Lattice, PieceMatcher
from riskloom.llm.token_counts import count_tokens
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    load_document_texts,
    conflicting_columns_preserved,
    with_conflicting_columns,
)

WORDS = [
    " the",
    " there",
    " therein",
    " then",
    "",
    "ing",
    " aaaaaaa",
    " año",
    "🦩x",
    " the",
]


def enumerate_segmentations(word: str, vocabulary) -> Iterator[list[int]]:
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if end == 1 or word[:end] in vocabulary.ids:
            first_id = vocabulary.ids.get(word[:end], vocabulary.unknown_id)
            yield from (
                [first_id, *rest]
                for rest in enumerate_segmentations(word[end:], vocabulary)
            )


def reference_token_count(text: str | None, vocabulary, log_probabilities) -> int:
    """Count tokens by running Viterbi over the whole text, without pre-tokenization or a trie."""
    text = " " + text.replace("▁", " ") if text else ""
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        candidates = []
        for start in range(max(0, end - 16), end):
            piece, (score, neg_count) = text[start:end], best[start]
            if piece in vocabulary.ids:
                candidates.append(
                    (score + log_probabilities[vocabulary.ids[piece]], neg_count - 1)
                )
            elif len(piece) == 1:
                candidates.append(
                    (
                        score + log_probabilities[vocabulary.unknown_id],
                        neg_count - len(piece.encode()),
                    )
                )
        best.append(max(candidates))
    return -best[-1][1]


def reference_forward_backward(
    text: str, vocabulary, log_probabilities
) -> tuple[float, np.ndarray]:
    """Return the text's log likelihood and expected piece counts, computed without pre-tokenization or a trie."""
    text, scores = f" {text}", log_probabilities.astype(float)
    spans = [
        (start, end)
        for end in range(1, len(text) + 1)
        for start in range(max(0, end - 16), end)
    ]
    spans = [
        (start, end)
        for start, end in spans
        if end - start == 1 or text[start:end] in vocabulary.ids
    ]
    edges = [
        (start, end, vocabulary.ids.get(text[start:end], vocabulary.unknown_id))
        for start, end in spans
    ]
    forward, backward = np.full((2, len(text) + 1), -np.inf)
    forward[0] = backward[-1] = 0
    for start, end, piece_id in edges:
        forward[end] = np.logaddexp(forward[end], forward[start] + scores[piece_id])
    expected_counts = np.zeros(len(scores))
    for start, end, piece_id in reversed(edges):
        backward[start] = np.logaddexp(
            backward[start], backward[end] + scores[piece_id]
        )
        expected_counts[piece_id] += np.exp(
            forward[start] + scores[piece_id] + backward[end] - forward[-1]
        )
    return forward[-1], expected_counts


def test_likelihoods_and_expected_counts_match_enumeration(vocabulary):
    log_probabilities = vocabulary.log_probabilities()
    frequencies = np.arange(1, len(WORDS) + 1)
    log_likelihoods = []
    expected_counts = np.zeros(len(log_probabilities))
    for word, frequency in zip(WORDS, frequencies):
        segmentations = list(enumerate_segmentations(word, vocabulary))
        probabilities = np.exp(
            [log_probabilities[segmentation].sum() for segmentation in segmentations]
        )
        log_likelihoods.append(np.log(probabilities.sum()))
        for segmentation, probability in zip(segmentations, probabilities):
            np.add.at(
                expected_counts,
                segmentation,
                frequency * probability / probabilities.sum(),
            )
    lattice = Lattice(pa.array(WORDS), PieceMatcher(vocabulary))
    assert lattice.size == len(
        {word[:end] for word in WORDS for end in range(len(word) + 1)}
    )
    assert lattice.log_likelihoods(log_probabilities) == pytest.approx(log_likelihoods)
    assert lattice.expected_uses(log_probabilities, frequencies) == pytest.approx(
        expected_counts
    )


def test_words_exceeding_trie_depth_give_same_results(vocabulary, monkeypatch):
    words = pa.array([*WORDS, "information" * 20, "да🦩" * 50])
    matcher = PieceMatcher(vocabulary)
    scores = vocabulary.log_probabilities()
    frequencies = np.arange(len(words))
    default_lattice = Lattice(words, matcher)
    monkeypatch.setattr("riskloom.llm.lattice.TRIE_DEPTH", 3)
    monkeypatch.setattr("riskloom.llm.lattice.CHARACTERS_AT_ONCE", 5)
    shallow_lattice = Lattice(words, matcher)
    assert not default_lattice.runs and len(shallow_lattice.runs) == 9
    assert list(shallow_lattice.token_counts(scores)) == list(
        default_lattice.token_counts(scores)
    )
    assert shallow_lattice.log_likelihoods(scores) == pytest.approx(
        default_lattice.log_likelihoods(scores), rel=1e-12
    )
    assert shallow_lattice.expected_uses(scores, frequencies) == pytest.approx(
        default_lattice.expected_uses(scores, frequencies)
    )


def test_token_counts_match_reference_viterbi(spark, vocabulary):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(8_000, 3), "information" * 2_000]),
        (4, "x"),
        (None, "no id"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)), vocabulary
    )
    actual = counts_df.collect()
    log_probabilities = vocabulary.log_probabilities()
    assert [row.n_tokens for row in actual] == [
        reference_token_count(row.text, vocabulary, log_probabilities) for row in actual
    ]
    assert len(actual) == len(rows) and conflicting_columns_preserved(
        counts_df, "n_tokens"
    )
    assert to_sorted_tuples(
        count_tokens(make_documents_df(spark, [(1, None)]), vocabulary), "n_tokens"
    ) == [(0,)]
    assert count_tokens(make_documents_df(spark, []), vocabulary).isEmpty()


def test_token_counts_approximate_bpe_counts(spark, small, vocabulary):
    bpe_total = sum(
        map(len, vocabulary.library().encode(list(load_document_texts(small).values())))
    )
    assert jobs.unigram_token_counts(spark, small).agg(F.sum("n_tokens")).first()[
        0
    ] == pytest.approx(bpe_total, rel=0.03)


def test_token_count_job_matches_reference_viterbi(spark, small, vocabulary):
    scores = vocabulary.log_probabilities()
    expected = {
        doc_id: reference_token_count(text, vocabulary, scores)
        for doc_id, text in load_document_texts(small).items()
    }
    assert (
        dict(
            to_sorted_tuples(
                jobs.unigram_token_counts(spark, small), "doc_id", "n_tokens"
            )
        )
        == expected
    )


def test_fitted_model_and_posteriors_match_reference_em(spark, vocabulary):
    examples = {
        "de": ["der Hund und die Katze", "in der Nation"],
        "en": ["the dog", "the dog", "information" * 2_000],
    }
    scores = np.tile(vocabulary.log_probabilities(), (2, 1))
    for _ in range(2):
        pairs = zip(examples.values(), scores)
        counts = np.array(
            [
                sum(
                    reference_forward_backward(text, vocabulary, row)[1]
                    for text in samples
                )
                for samples, row in pairs
            ]
        )
        pooled = (counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[1])
        scores = np.log(0.5 * counts / counts.sum(axis=1, keepdims=True) + 0.5 * pooled)
    train_df = spark.createDataFrame(
        [(text, lang) for lang, samples in examples.items() for text in samples],
        ["text", "lang"],
    )
    model = fit_languages(train_df, vocabulary, steps=2, smoothing=0.5)
    assert model.log_probabilities == pytest.approx(scores, abs=1e-4)

    texts = ["zzz", "the Hund", "die dog", "a" * 20_000]
    expected = []
    for text in texts:
        log_joint = np.log([2, 3]) + [
            reference_forward_backward(text, vocabulary, row)[0]
            for row in model.log_probabilities
        ]
        expected.append(
            (
                model.languages[log_joint.argmax()],
                pytest.approx(1 / np.exp(log_joint - log_joint.max()).sum()),
            )
        )
    actual = to_sorted_tuples(
        identify_languages(make_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1:] for row in actual] == expected and min(
        row[2] for row in actual
    ) < 0.9


def test_predicts_held_out_languages_without_label_leakage(spark, medium, tmp_path):
    docs_df = spark.read.parquet(f"{medium}/documents.parquet")
    predictions_df = jobs.document_languages(spark, medium)
    accuracy = (
        predictions_df.join(docs_df, "doc_id")
        .filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
    )
    assert accuracy >= 0.98
    mislabeled_df = docs_df.withColumn(
        "lang", F.when(held_out(), "xx").otherwise(F.col("lang"))
    ).drop("source")
    mislabeled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        jobs.document_languages(spark, str(tmp_path)), predictions_df, tolerance=1e-5
    )


def test_language_identification_handles_edge_cases(spark, vocabulary):
    examples = [
        ("the cat and the dog", "en"),
        ("der Hund und die Katze", "de"),
        ("der Hund und die Katze", "at"),
    ]
    examples = spark.createDataFrame(
        [*examples, (None, "en"), ("unlabelled", None)], "text string, lang string"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "the dog " * 50_000),
        (21, "die Katze"),
        (21, "die Katze"),
        (None, "and the"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = identify_languages(
        docs_df, fit_languages(examples, vocabulary, steps=1)
    )
    actual = to_sorted_tuples(result_df, "doc_id", "lang_pred", "score")
    assert [doc_id for doc_id, *prediction in actual if prediction == ["und", 0]] == [
        0,
        1,
        2,
        3,
        7,
    ]
    assert [row[1] for row in (actual[0], *actual[-3:])] == ["en", "en", "at", "at"]
    assert actual[-1][2] == pytest.approx(
        0.5, abs=0.01
    ) and conflicting_columns_preserved(result_df, "score", "lang_pred")

    empty_model = fit_languages(examples.limit(0), vocabulary)
    assert set(
        to_sorted_tuples(identify_languages(docs_df, empty_model), "lang_pred", "score")
    ) == {("und", 0)}
    assert identify_languages(make_documents_df(spark, []), empty_model).isEmpty()
    with pytest.raises(InputError, match="More than 2 languages"):
        fit_languages(examples, vocabulary, max_languages=2)
