"""PCA whitening: project embeddings onto their leading principal components, each scaled to unit variance.

Tasks centre vectors before multiplying them, so a large common offset causes no loss of precision. Only the aggregated
covariance is collected to the driver, and only the projection is broadcast: both are bounded by the dimensionality.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.domain import InputError
from riskloom.llm.batches import lengths_to_offsets, share
from riskloom.llm.eigen import leading_eigenpairs
from riskloom.llm.storage import read_arrays, cleanup_scope, materialize, write_arrays

_log = logging.getLogger(__name__)

# The covariance matrix takes 128 MB at this dimensionality.
MAX_DIMENSIONS = 4096
# Each task emits a full matrix. With this many vectors per dimension, its output is small relative to its input.
VECTORS_PER_DIMENSION = 32


@dataclass(frozen=True)
class Whitening:
    """A projection fitted on `n_vectors` with the given `sums`. Row i of `components` has variance `variances[i]`.

    `remainder` corrects the rounding error in the mean. `identity_error` is the maximum absolute difference between
    the covariance of the whitened training vectors and the identity matrix.
    """

    n_vectors: int
    sums: np.ndarray
    remainder: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (
            (vectors - self.sums / self.n_vectors - self.remainder)
            @ self.components.T
            / np.sqrt(self.variances)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the projection to a new directory, so that later embeddings can be projected into the same space."""
        write_arrays(spark, path, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        return cls(
            **{
                name: array if array.ndim else array.item()
                for name, array in read_arrays(spark, path).items()
            }
        )


def fit_whitening(
    vectors: DataFrame, n_components: int = 16, max_dimensions: int = MAX_DIMENSIONS
) -> Whitening:
    """Fit on the distinct values of `embedding`, so duplicates do not bias the components. Other columns are ignored.

    Vectors that are null, empty or contain a null or non-finite value are skipped. If lengths differ, only the most
    common length is used (the shortest on ties), and a warning reports how many vectors were excluded. Zero-variance
    directions cannot be whitened, so there may be fewer than `n_components`: none for empty input or a single vector.
    Components with equal variance form an arbitrary orthonormal basis of their subspace. Raises `InputError` if the
    dimensionality exceeds `max_dimensions`.
    """
    with cleanup_scope(vectors.sparkSession):
        # Cast to double only after the shuffle, to avoid doubling the shuffle size for single-precision input.
        distinct_vectors = materialize(
            vectors.select("embedding")
            .filter(is_valid_vector(_cast_embedding()))
            .distinct()
        ).select(_cast_embedding())
        length_counts = distinct_vectors.groupBy(
            F.size("embedding").alias("length")
        ).count()
        most_common = (
            length_counts.selectExpr("*", "sum(count) OVER () - count")
            .orderBy(F.desc("count"), "length")
            .first()
        )
        dimensions, n_vectors, n_excluded = most_common or (0, 0, 0)
        if n_excluded:
            _log.warning(
                "%d distinct vectors do not have %d dimensions and cannot be whitened",
                n_excluded,
                dimensions,
            )
        if dimensions > max_dimensions:
            raise InputError(
                f"The vectors have {dimensions:,} dimensions, more than {max_dimensions:,}"
            )
        if not n_vectors:
            return Whitening(
                0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
            )
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, n_vectors // (VECTORS_PER_DIMENSION * dimensions)
        )
        training = distinct_vectors.filter(F.size("embedding") == dimensions).coalesce(
            min(num_partitions, 2**31 - 1)
        )

        sums = _summed(training, lambda rows: rows.sum(axis=0))
        mean_correction, covariance = _mean_and_covariance(
            training, lambda rows: rows - sums / n_vectors, dimensions
        )
        if not np.isfinite(covariance).all():
            raise InputError(
                "The vectors are too large for their covariance to fit in double precision"
            )
        variances, components = leading_eigenpairs(covariance, n_components)
        has_variance = variances > dimensions * np.finfo(float).eps * covariance.trace()
        model = Whitening(
            n_vectors,
            sums,
            mean_correction,
            components[has_variance],
            variances[has_variance],
            float(covariance.trace()),
        )

        broadcast_model = share(vectors.sparkSession, model)
        _, whitened_cov = _mean_and_covariance(
            training,
            lambda rows: broadcast_model.value.project(rows),
            len(model.variances),
        )
        return replace(
            model,
            identity_error=float(
                np.abs(whitened_cov - np.eye(len(whitened_cov))).max(initial=0)
            ),
        )


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add the array column `whitened`, the projection of `embedding` onto each component. No shuffle is required.

    The result is null if the vector is null, empty, contains a null or non-finite value, or is not the fitted length.
    Rows are projected independently, including duplicates and rows without an id. Other columns pass through.
    """
    broadcast_model = share(vectors.sparkSession, model)

    @F.arrow_udf("array<double>")
    def project_embeddings(embeddings: pa.Array) -> pa.Array:
        projection = broadcast_model.value
        n_components, dimensions = projection.components.shape
        is_valid = embeddings.value_lengths().fill_null(0).to_numpy() == (
            dimensions or -1
        )
        rows = (
            embeddings.filter(is_valid)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(is_valid.sum(), dimensions)
        )
        is_finite = np.isfinite(rows).all(axis=1)
        is_valid[is_valid] = is_finite
        offsets = pa.array(lengths_to_offsets(is_valid * n_components), pa.int32())
        return pa.ListArray.from_arrays(
            offsets,
            projection.project(rows[is_finite]).ravel(),
            mask=pa.array(~is_valid),
        )

    return vectors.withColumn("whitened", project_embeddings(_cast_embedding()))


def is_valid_vector(vector: Column) -> Column:
    """Return a predicate matching non-empty vectors that contain only finite values."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda value: F.abs(value) < float("inf")
    )


def _cast_embedding() -> Column:
    return F.col("embedding").cast("array<double>").alias("embedding")


def _mean_and_covariance(
    vectors: DataFrame, centre: Callable[[np.ndarray], np.ndarray], dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance after `centre`, which maps the vectors to `dimensions` roughly centred values."""

    def compute_gram_triangle(rows: np.ndarray) -> np.ndarray:
        # Prepend a column of ones so that the first row of the Gram matrix holds the count and the sums.
        centred = np.column_stack([np.ones(len(rows)), centre(rows)])
        return (centred.T @ centred)[np.tri(dimensions + 1, dtype=bool)]

    gram = np.zeros((dimensions + 1, dimensions + 1))
    gram[np.tri(dimensions + 1, dtype=bool)] = _summed(vectors, compute_gram_triangle)
    moments = (gram + np.tril(gram, -1).T) / gram[0, 0]
    return moments[0, 1:], moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def _summed(
    vectors: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the 1-D output of `of_batch` over all batches, first per partition and then element-wise in a shuffle."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            of_batch(batch["embedding"].flatten().to_numpy().reshape(len(batch), -1))
            for batch in batches
        )
        if np.ndim(total):
            yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    cell_sums = (
        vectors.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    return cell_sums.toArrow().sort_by("cell")[1].to_numpy()
