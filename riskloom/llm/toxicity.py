"""A linear toxicity classifier on character n-grams, each scaled by its naive Bayes log-count ratio.

Follows Wang and Manning, "Baselines and Bigrams" (2012), with logistic loss so that scores are
probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    lengths_to_offsets,
    flatten_code_points,
    limit_arrow_batch_size,
    share,
    slice_batches,
    segment_sums,
)
from riskloom.llm.corpus import sanitize_text
from riskloom.llm.storage import read_arrays, materialize, write_arrays

NGRAM_ORDERS = (4, 6, 8)
MAX_PER_CLASS = 25_000
# These two settings affect the regression's performance, but not its optimum.
EXAMPLES_PER_TASK = 2**13
FIRST_WORKING_SET = 2**14
_L1_RATIO = 0.1
_BUCKET_BITS = 22
# Whitespace and sentence punctuation are normalised to a space.
_WORD_DELIMITERS = np.array([ord(char) for char in '\t\n\v\f\r.,;:!?"()[]'], np.uint32)
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 2**17
_TEXTS_PER_BATCH = 32
_BUCKETS_PER_BLOCK = 2**14


@dataclass(frozen=True)
class NgramFeatures:
    """The hash buckets of the selected n-grams and their log-count ratios."""

    buckets: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _is_used(self) -> np.ndarray:
        return np.bincount(self.buckets, minlength=2**_BUCKET_BITS) > 0

    def present_in(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened indices of the features present in each text, and the per-text offsets."""
        rows, buckets = _hash_ngrams(texts, self._is_used)
        return np.searchsorted(self.buckets, buckets), np.searchsorted(
            rows, np.arange(len(texts) + 1)
        )


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramFeatures
    coefficients: np.ndarray
    intercept: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        return self.of_features(*self.features.present_in(texts))

    def of_features(
        self, feature_indices: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Score texts from the output of `NgramFeatures.present_in`."""
        margins = self.intercept + segment_sums(
            (self.coefficients * self.features.ratios)[feature_indices], offsets
        )
        return np.exp(-np.logaddexp(0, -margins))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, so that other corpora can be scored without the labels."""
        features = {"buckets": self.features.buckets, "ratios": self.features.ratios}
        write_arrays(
            spark,
            path,
            **features,
            coefficients=self.coefficients,
            intercept=self.intercept,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        saved = read_arrays(spark, path)
        return cls(
            NgramFeatures(saved["buckets"], saved["ratios"]),
            saved["coefficients"],
            saved["intercept"].item(),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = MAX_PER_CLASS,
    min_ratio: float = 1.0,
    min_evidence: float = 6.63,
    penalty: float = 4.0,
) -> ToxicityModel:
    """Train a classifier on the full text of the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Training uses a deterministic sample of at most `max_per_class` documents per class, with balanced class weights.
    Texts are deduplicated, and a document with conflicting labels is treated as toxic. An n-gram is selected as a
    feature if its absolute log-count ratio is at least `min_ratio` and its G statistic is at least `min_evidence`
    (p < 0.01); the feature count is limited only by the hash space. `penalty` is the elastic net strength relative to
    the summed loss. If a class is missing or no feature is selected, the model predicts the smoothed fraction of toxic
    examples for every text, which is below 0.5 when there are no examples.
    """
    limit_arrow_batch_size(docs.sparkSession)
    examples = materialize(_sample_examples(docs, labels, max_per_class))
    class_counts = {0: 0, 1: 0} | dict(examples.groupBy("toxic").count().collect())
    features = NgramFeatures(np.zeros(0, np.int64), np.zeros(0))
    g_stats = np.zeros(0)
    if all(class_counts.values()):
        features, g_stats = _select_features(
            examples, class_counts, min_ratio, min_evidence
        )
    if not len(features.buckets):
        return ToxicityModel(
            features,
            np.zeros(0),
            float(np.log((class_counts[1] + 0.5) / (class_counts[0] + 1))),
        )
    return _fit_elastic_net(
        _aggregate_feature_sets(examples, features, class_counts),
        features,
        g_stats,
        penalty / sum(class_counts.values()),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add `output_col` with the probability that the document is toxic, based only on its full text.

    Null and empty texts get the same score as any text with no selected n-grams. Rows are scored independently,
    including duplicates and rows without an id. No shuffle is required.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = share(docs.sparkSession, model)

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.predict(texts))

    return docs.withColumn(output_col, predict_toxicity(sanitize_text()))


def cross_validated_scores(
    docs: DataFrame,
    labels: DataFrame,
    folds: int = 3,
    max_per_class: int = MAX_PER_CLASS,
    **fit_params: float,
) -> DataFrame:
    """Return each training example of `fit_toxicity` (text, toxic) with its `fold` and out-of-fold `score`.

    Use these scores to tune `fit_params` without touching the held-out test labels. Folds are assigned by text hash,
    so duplicate texts cannot leak between training and validation. The result is empty if there are no labels.
    """
    sampled = _sample_examples(docs, labels, max_per_class).withColumn(
        "doc_id", F.xxhash64("text")
    )
    examples = materialize(sampled.withColumn("fold", F.pmod("doc_id", F.lit(folds))))
    scored_folds = []
    for fold in range(folds):
        training = examples.filter(F.col("fold") != fold)
        model = fit_toxicity(training, training, max_per_class, **fit_params)
        scored_folds.append(
            score_toxicity(examples.filter(F.col("fold") == fold), model)
        )
    return reduce(DataFrame.union, scored_folds).drop("doc_id")


def _hash_ngrams(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hash lower-cased n-grams into sorted, distinct (row, bucket) pairs, optionally filtered by `bucket_mask`."""
    code_points, offsets = flatten_code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    row_indices = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    packed_pairs = [np.zeros(0, np.int64)]
    for start in range(0, len(code_points), _CHARACTERS_AT_ONCE):
        chunk = slice(start, start + _CHARACTERS_AT_ONCE + max(NGRAM_ORDERS) - 1)
        chars = np.where(
            np.isin(code_points[chunk], _WORD_DELIMITERS), ord(" "), code_points[chunk]
        )
        rows = row_indices[chunk]
        hashes, chunk_pairs = chars * _HASH_MULTIPLIER, []
        for order in range(2, max(NGRAM_ORDERS) + 1):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + chars[order - 1 :]
            ) * _HASH_MULTIPLIER
            if order in NGRAM_ORDERS:
                buckets = hashes >> (32 - _BUCKET_BITS)
                start_rows = rows[: len(hashes)]
                is_valid = start_rows == rows[order - 1 :]
                if bucket_mask is not None:
                    is_valid &= bucket_mask.take(buckets)
                chunk_pairs.append(
                    start_rows[is_valid].astype(np.int64) << _BUCKET_BITS
                    | buckets[is_valid]
                )
        packed_pairs.append(_sorted_unique(chunk_pairs, "quicksort"))
    packed_pairs = _sorted_unique(packed_pairs, "stable")
    return (packed_pairs >> _BUCKET_BITS).astype(np.int32), (
        packed_pairs & (2**_BUCKET_BITS - 1)
    ).astype(np.int32)


def _sorted_unique(parts: list[np.ndarray], kind: str) -> np.ndarray:
    values = np.concatenate(parts)
    values.sort(kind=kind)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample labelled texts. Capping the sample lets its labels be broadcast, which avoids shuffling the corpus."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean, toxic = (
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    return texts.select(sanitize_text().alias("text"), "toxic").distinct()


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count clean and toxic examples per bucket. Counts are shuffled in blocks rather than as millions of rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2**_BUCKET_BITS), np.int32)
        for batch in slice_batches(batches, _TEXTS_PER_BATCH):
            rows, buckets = _hash_ngrams(batch["text"])
            np.add.at(
                counts.ravel(),
                batch["toxic"].to_numpy()[rows] << _BUCKET_BITS | buckets,
                np.int32(1),
            )
        for start in range(0, 2**_BUCKET_BITS, _BUCKETS_PER_BLOCK):
            block = counts[:, start : start + _BUCKETS_PER_BLOCK]
            yield pa.record_batch({"first": [start], "counts": [block.tobytes()]})

    def merge_counts(blocks: pa.Table) -> pa.Table:
        counts = sum(
            np.frombuffer(block.as_buffer(), np.int32) for block in blocks["counts"]
        ).reshape(2, -1)
        nonzero = np.flatnonzero(counts.any(axis=0))
        return pa.table(
            [blocks["first"][0].as_py() + nonzero, *counts[:, nonzero]],
            ["bucket", "clean", "toxic"],
        )

    blocks = examples.mapInArrow(count_partition, "first long, counts binary")
    return blocks.groupBy("first").applyInArrow(
        merge_counts, "bucket long, clean int, toxic int"
    )


def _select_features(
    examples: DataFrame,
    class_counts: dict[int, int],
    min_ratio: float,
    min_evidence: float,
) -> tuple[NgramFeatures, np.ndarray]:
    """Return the selected features and their G statistics."""
    counts = materialize(_count_document_frequencies(examples))
    clean, toxic = F.col("clean"), F.col("toxic")
    clean_total, toxic_total = (
        total or 1 for total in counts.agg(F.sum(clean), F.sum(toxic)).first()
    )
    # Two pseudocounts, split in proportion to the classes' n-gram totals, shrink the ratios of rare n-grams towards 0.
    smoothing = 2 / (clean_total + toxic_total)
    ratio = F.log((toxic / toxic_total + smoothing) / (clean / clean_total + smoothing))
    rate = (clean + toxic) / sum(class_counts.values())
    cells = [
        (observed, size * rate)
        for observed, size in ((clean, class_counts[0]), (toxic, class_counts[1]))
    ]
    cells += [
        (size - observed, size * (1 - rate))
        for observed, size in ((clean, class_counts[0]), (toxic, class_counts[1]))
    ]
    g_stat = 2 * sum(
        F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0)
        for observed, expected in cells
    )
    bucket_stats = counts.select(
        "bucket", ratio.alias("ratio"), g_stat.alias("evidence")
    )
    significant = bucket_stats.filter(
        (F.abs("ratio") >= min_ratio) & (F.col("evidence") >= min_evidence)
    )
    selected = significant.toArrow().sort_by("bucket")
    return (
        NgramFeatures(selected["bucket"].to_numpy(), selected["ratio"].to_numpy()),
        selected["evidence"].to_numpy(),
    )


def _fit_elastic_net(
    feature_sets: DataFrame,
    features: NgramFeatures,
    g_stats: np.ndarray,
    reg_param: float,
) -> ToxicityModel:
    """Fit the elastic net over all features using a working set method.

    The L1 penalty keeps most coefficients at 0, so the solver starts from the features with the highest G statistics
    and expands the working set until no excluded feature has a gradient that exceeds the L1 penalty.
    """
    # Standardising the features would undo their scaling.
    regression = LogisticRegression(
        labelCol="toxic",
        weightCol="weight",
        standardization=False,
        regParam=reg_param,
        elasticNetParam=_L1_RATIO,
    )
    working_set = np.sort(np.argsort(-g_stats, kind="stable")[:FIRST_WORKING_SET])
    while True:
        fitted = regression.fit(_to_sparse_vectors(feature_sets, features, working_set))
        coefficients = np.zeros(len(g_stats))
        coefficients[working_set] = fitted.coefficients.toArray()
        model = ToxicityModel(features, coefficients, fitted.intercept)
        if len(working_set) == len(g_stats):
            return model
        # Also add features that are close to the threshold, to reduce the number of refits.
        candidates, abs_gradients = _find_kkt_violations(
            feature_sets, model, reg_param * _L1_RATIO / 2
        )
        if np.isin(
            candidates[abs_gradients > reg_param * _L1_RATIO], working_set
        ).all():
            return model
        working_set = np.union1d(working_set, candidates)


def _find_kkt_violations(
    feature_sets: DataFrame, model: ToxicityModel, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and absolute loss gradients of the features whose absolute gradient exceeds `threshold`."""
    broadcast_model = share(feature_sets.sparkSession, model)

    def compute_partition_gradient(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ratios = broadcast_model.value.features.ratios
        gradient = np.zeros(len(ratios))
        for batch in batches:
            feature_indices = batch["present"].flatten().to_numpy()
            lengths = batch["present"].value_lengths().to_numpy()
            errors = (
                broadcast_model.value.of_features(
                    feature_indices, lengths_to_offsets(lengths)
                )
                - batch["toxic"].to_numpy()
            )
            gradient += np.bincount(
                feature_indices,
                np.repeat(errors * batch["weight"].to_numpy(), lengths),
                len(ratios),
            )
        yield pa.record_batch(
            {"number": np.arange(len(gradient)), "slope": gradient * ratios}
        )

    abs_gradients = (
        feature_sets.mapInArrow(compute_partition_gradient, "number long, slope double")
        .groupBy("number")
        .agg(F.abs(F.sum("slope")))
    )
    violations = (
        abs_gradients.toDF("number", "size").filter(F.col("size") > threshold).toArrow()
    )
    return violations["number"].to_numpy(), violations["size"].to_numpy()


def _aggregate_feature_sets(
    examples: DataFrame, features: NgramFeatures, class_counts: dict[int, int]
) -> DataFrame:
    """Aggregate to one weighted row per class and feature set, in a fixed order so that training is deterministic."""
    broadcast_features = share(examples.sparkSession, features)

    @F.arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        feature_indices, offsets = broadcast_features.value.present_in(texts)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), feature_indices.astype(np.int32)
        )

    feature_sets = (
        examples.select("toxic", extract_features("text").alias("present"))
        .groupBy("toxic", "present")
        .count()
    )
    weight = F.col("count") / F.when(
        F.col("toxic") == 1, 2 * class_counts[1]
    ).otherwise(2 * class_counts[0])
    num_partitions = -(-sum(class_counts.values()) // EXAMPLES_PER_TASK)
    ordered = feature_sets.repartition(num_partitions, "present").sortWithinPartitions(
        "toxic", "present"
    )
    return materialize(ordered.select("toxic", weight.alias("weight"), "present"))


def _to_sparse_vectors(
    feature_sets: DataFrame, features: NgramFeatures, working_set: np.ndarray
) -> DataFrame:
    """Encode the features in `working_set` as Spark ML sparse vectors, using the `VectorUDT` storage format."""
    ratios = features.ratios[working_set]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_indices = batch["present"].flatten().to_numpy()
            num_rows = len(batch)
            active_positions = np.flatnonzero(np.isin(feature_indices, working_set))
            offsets = np.searchsorted(
                active_positions, lengths_to_offsets(batch["present"].value_lengths())
            ).astype(np.int32)
            vector_indices = np.searchsorted(
                working_set, feature_indices[active_positions]
            ).astype(np.int32)
            list_arrays = (
                pa.ListArray.from_arrays(offsets, values)
                for values in (vector_indices, ratios[vector_indices])
            )
            fields = [
                np.zeros(num_rows, np.int8),
                np.full(num_rows, len(working_set), np.int32),
                *list_arrays,
            ]
            vectors = pa.StructArray.from_arrays(
                fields, ["type", "size", "indices", "values"]
            )
            yield batch.drop_columns("present").append_column("features", vectors)

    return materialize(
        feature_sets.mapInArrow(
            convert, feature_sets.drop("present").schema.add("features", VectorUDT())
        )
    )
