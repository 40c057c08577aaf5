"""Language identification using one unigram model per language over a fixed vocabulary.

A text's likelihood in each language is marginalised over all its segmentations into pieces, so no language is scored
on a segmentation optimised for another.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import limit_arrow_batch_size, share, segment_sums
from riskloom.llm.corpus import sanitize_text, expand_struct
from riskloom.llm.lattice import Lattice, PieceMatcher
from riskloom.llm.storage import read_arrays, materialize, write_arrays
from riskloom.llm.vocabulary import PreTokenizer, Vocabulary
from riskloom.operators.sizing import collect_bounded

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. Row i of `log_probabilities` holds the piece distribution for `languages[i]`."""

    pre_tokenize: PreTokenizer
    finder: PieceMatcher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        words = self.pre_tokenize(texts)
        lattice = Lattice(words.distinct, self.finder)
        language_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            word_scores = map(lattice.log_likelihoods, self.log_probabilities)
            log_likelihoods = np.column_stack(
                [segment_sums(row[words.index], words.bounds) for row in word_scores]
            )
            has_letter = np.array(
                [any(map(str.isalpha, text)) for text in texts.to_pylist()], bool
            )
            log_joint = log_likelihoods[has_letter] + self.log_priors
            language_ids[has_letter] = log_joint.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted parameters to a new directory. The vocabulary is not saved."""
        params = {
            "log_priors": self.log_priors,
            "log_probabilities": self.log_probabilities,
        }
        write_arrays(spark, path, languages=self.languages, **params)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, vocabulary: Vocabulary
    ) -> "LanguageModel":
        """Load a saved model. `vocabulary` must be the one that the model was fitted with."""
        params = read_arrays(spark, path)
        languages = params.pop("languages").tolist()
        return cls(
            PreTokenizer(vocabulary), PieceMatcher(vocabulary), languages, **params
        )


def fit_languages(
    examples: DataFrame,
    vocabulary: Vocabulary,
    steps: int = 3,
    smoothing: float = 0.02,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit a model on `text` and `lang` of all labelled rows, using `steps` iterations of expectation maximisation.

    The texts are aggregated once into (language, pre-token) counts, and the iterations run on those counts. Each
    language's distribution is interpolated with the pooled distribution, which gets weight `smoothing`, so pieces
    unseen in training favour no language. The model stores one value per language and piece; exceeding
    `max_languages` raises an error.

    Texts are not truncated and rows are not deduplicated. A null or empty text contributes only to its language's
    prior. Other columns are ignored. If there are no examples, the model has no languages.
    """
    limit_arrow_batch_size(examples.sparkSession)
    examples = examples.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna(subset="lang")
    doc_counts = dict(
        sorted(
            collect_bounded(
                examples.groupBy("lang").count(), max_languages, "languages"
            )
        )
    )
    model = LanguageModel(
        PreTokenizer(vocabulary),
        PieceMatcher(vocabulary),
        languages=list(doc_counts),
        log_priors=np.log(list(doc_counts.values())),
        log_probabilities=np.tile(
            vocabulary.log_probabilities().astype(np.float32), (len(doc_counts), 1)
        ),
    )
    if not doc_counts:
        return model
    word_counts = materialize(_count_words(examples, model.pre_tokenize))
    for _ in range(steps):
        expected_counts = _compute_expected_counts(word_counts, model)
        pooled = (expected_counts.sum(axis=0) + 1) / (
            expected_counts.sum() + expected_counts.shape[1]
        )
        mle = expected_counts / np.maximum(
            expected_counts.sum(axis=1, keepdims=True), 1
        )
        model = replace(
            model,
            log_probabilities=np.log((1 - smoothing) * mle + smoothing * pooled).astype(
                np.float32
            ),
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language based only on the full text, and `score`, its posterior probability.

    A text that is null or has no letters gets `und` and 0, as does every text if the model has no languages. Ties are
    broken by language name, ascending. Rows are scored independently, including duplicates and rows without an id.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = share(docs.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return expand_struct(docs, predict_language(sanitize_text()))


def _count_words(examples: DataFrame, pre_tokenize: PreTokenizer) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, rows in _split_by_language(batches):
            words = pre_tokenize(rows["text"])
            labels = pa.repeat(language, len(words.distinct))
            distinct_words = words.distinct.cast("string")
            yield pa.record_batch(
                {"lang": labels, "word": distinct_words, "n": np.bincount(words.index)}
            )

    counts = examples.mapInArrow(count_words, "lang string, word string, n long")
    return (
        counts.groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .sortWithinPartitions("lang", "word")
    )


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    broadcast_model = share(word_counts.sparkSession, model)

    def e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        totals = defaultdict(float)
        for language, rows in _split_by_language(batches):
            language_id = local_model.languages.index(language)
            lattice = Lattice(rows["word"], local_model.finder)
            totals[language_id] += lattice.expected_uses(
                local_model.log_probabilities[language_id], rows["n"].to_numpy()
            )
        for language_id, piece_counts in totals.items():
            piece_ids = np.flatnonzero(piece_counts)
            yield pa.record_batch(
                {
                    "cell": language_id * len(piece_counts) + piece_ids,
                    "uses": piece_counts[piece_ids],
                }
            )

    cells = (
        word_counts.mapInArrow(e_step, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum("uses"))
        .toArrow()
    )
    broadcast_model.unpersist()
    expected_counts = np.zeros(model.log_probabilities.shape)
    expected_counts.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return expected_counts


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["lang"], language))
