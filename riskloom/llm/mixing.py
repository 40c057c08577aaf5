"""Temperature sampling: compute mixture weights for the sources of a corpus and sample documents to match them."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.corpus import temp_column_name
from riskloom.llm.skew import join_skewed
from riskloom.llm.storage import materialize

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Size and balance constraints for a training mixture.

    `budget` is the mixture size as a multiple of the corpus token count. `evenness` is the minimum entropy of the
    weights, as a fraction of the entropy of uniform weights. `max_epochs` caps the number of passes over any source
    and takes precedence over `evenness`.
    """

    budget: float = 0.8
    evenness: float = 0.99
    max_epochs: float = 4.0

    def __post_init__(self):
        if not (0 < self.budget <= self.max_epochs and 0 <= self.evenness <= 1):
            raise ValueError(
                "A mix needs 0 < budget <= max_epochs and an evenness between 0 and 1"
            )


def choose_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> float:
    """Choose the token share exponent in [0, 1], given that `source_counts[i]` sources have `sizes[i]` tokens each.

    A lower exponent increases both the entropy and the oversampling of the smallest source. The result is the highest
    exponent that meets the entropy target, unless the epoch limit requires a higher one.
    """
    shares = sizes / (sizes @ source_counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ source_counts)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return entropy >= target.evenness * np.log(source_counts.sum()) - 1e-12

    def within_epoch_limit(exponent: float) -> bool:
        return (
            target.budget * (compute_weights(exponent) / shares).max()
            <= target.max_epochs
        )

    return max(
        _bisect_boundary(meets_entropy_target, holds_at=0.0, towards=1.0),
        _bisect_boundary(within_epoch_limit, holds_at=1.0, towards=0.0),
    )


def compute_source_weights(docs: DataFrame, target: MixTarget) -> DataFrame:
    """Return the document count, token count, exponent, weight and epochs of each source in `docs` (source, n_tokens).

    Only the distinct source sizes are collected to the driver. A corpus of T tokens has fewer than sqrt(2 T) of them.
    """
    sources = materialize(
        docs.groupBy("source").agg(
            F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        )
    )
    histogram = sources.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = choose_exponent(sizes, counts, target) if len(sizes) else 1.0
    weight = F.try_divide(
        F.pow("tokens", exponent), F.lit(float(sizes**exponent @ counts))
    )
    epochs = F.round(
        weight * target.budget * float(sizes @ counts) / F.col("tokens"), 12
    )
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "epochs": epochs}
    )


def sample_mixture(
    docs: DataFrame, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """Sample from `docs` (doc_id, source, n_tokens), returning one row for each time a document is sampled.

    The n documents of a source are hash-partitioned into sqrt(n) blocks. Each epoch reads the blocks in a new
    permutation, and sampling stops at the source's token budget, to within half a document. `progress` runs from 0 to
    1 in every source, so sorting by it interleaves the sources according to their weights. Window partitions hold at
    most about sqrt(n) rows, and the result depends on `seed` but not on the order or partitioning of the input.

    Columns: doc_id, source, n_tokens, epoch (zero-based), block, progress, weight, exponent. A null source is treated
    as its own source, and a null or zero token count as one token. Rows with the same id are deduplicated, taking the
    maximum source and token count; rows without an id are dropped. Other columns are ignored.
    """
    n_tokens = F.greatest(F.max("n_tokens").cast("long"), F.lit(1))
    grouped = docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
    # Wrap the source in a struct to make joins on it null-safe.
    docs = materialize(
        grouped.agg(
            F.struct(F.max("source").alias("name")).alias("source"),
            n_tokens.alias("n_tokens"),
        )
    )
    sources = compute_source_weights(docs, target)
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.sqrt("documents")))
    docs_with_counts = join_skewed(
        docs, sources.select("source", "documents"), "source", "documents"
    )
    doc_blocks = docs_with_counts.select(
        "doc_id", "source", "n_tokens", block.alias("block")
    )

    blocks = (
        doc_blocks.groupBy("source", "block")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .join(sources, "source")
    )
    blocks = blocks.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.floor("epochs").cast("int")))
    )
    start = F.col("epoch") * F.col("tokens") + _token_offset(
        "block", ["source", "epoch"], seed
    )
    budget = F.col("epochs") * F.col("tokens")
    selected_blocks = (
        blocks.withColumn("start", start)
        .filter(F.col("start") < budget)
        .drop("n_tokens")
    )

    midpoint = (
        F.col("start")
        + _token_offset("doc_id", ["source", "block", "epoch"], seed)
        + F.col("n_tokens") / 2
    )
    samples = (
        doc_blocks.join(selected_blocks, ["source", "block"])
        .withColumn("progress", midpoint / budget)
        .filter("progress <= 1")
    )
    samples = samples.withColumn("source", F.col("source.name"))
    return samples.select(
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        "block",
        "progress",
        "weight",
        "exponent",
    )


def join_sampled_documents(docs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the rows of `docs` with all their columns, repeated once for each time their id was sampled."""
    count_col = temp_column_name()
    copy_col = temp_column_name()
    sampled_docs = docs.join(
        materialize(samples.groupBy("doc_id").agg(F.count("*").alias(count_col))),
        "doc_id",
    )
    return docs.limit(0).unionByName(
        sampled_docs.withColumn(
            copy_col, F.explode(F.sequence(F.lit(1), count_col))
        ).drop(count_col, copy_col)
    )


def _token_offset(id_col: str, partition_cols: list[str], seed: int) -> Column:
    """Return the token total of the preceding rows in this epoch's permutation of the window partition."""
    window = Window.partitionBy(*partition_cols).orderBy(
        F.xxhash64(id_col, "epoch", F.lit(seed)), id_col
    )
    return F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("n_tokens")


def _bisect_boundary(
    predicate: Callable[[float], bool], holds_at: float, towards: float
) -> float:
    """Bisect for the value nearest to `towards` at which a monotonic predicate still holds."""
    if predicate(towards):
        return towards
    for _ in range(_BISECTION_STEPS):
        midpoint = (holds_at + towards) / 2
        holds_at, towards = (
            (midpoint, towards) if predicate(midpoint) else (holds_at, midpoint)
        )
    return holds_at
