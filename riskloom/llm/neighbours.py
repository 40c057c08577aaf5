"""Approximate maximum inner product search using an inverted file (IVF) index and adaptive dimension sampling.

An extra coordinate gives all vectors the same norm, which reduces maximum inner product search to nearest neighbour
search. After a random rotation, the distance over the first d coordinates estimates the full distance, and a hypothesis
test prunes a candidate once that estimate clearly exceeds the current k-th best (Gao and Long, "High-Dimensional
Approximate Nearest Neighbor Search: with Reliable and Efficient Distance Comparison Operations", 2023).

For nearly orthogonal vectors, most of the estimate's variance comes from the norms of their first d coordinates.
These norms are known, so a second test removes them from the partial distance and checks the partial inner product.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.domain import InputError
from riskloom.llm.batches import (
    lengths_to_offsets,
    limit_arrow_batch_size,
    concat_ranges,
    share,
    slice_batches,
)
from riskloom.llm.corpus import deduplicate_by_id
from riskloom.llm.skew import join_skewed
from riskloom.llm.storage import read_arrays, materialize, write_arrays

_log = logging.getLogger(__name__)

# Limits on data collected to the driver: the k-means training sample and the queries used to calibrate the probes.
MAX_SAMPLE_ELEMENTS = 2**22
SAMPLE_VECTORS_PER_LIST = 50
CALIBRATION_QUERIES = 256
# Per-task limits: vector elements in an index shard, and queries searched against it together.
ELEMENTS_PER_SHARD = 2**21
QUERIES_PER_TASK = 4096
# Fraction of a query's probes used to compute its initial score threshold.
INITIAL_PROBE_FRACTION = 1 / 8

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_KMEANS_STEPS = 10
_TILE_ROWS = 256
# Exceeds the rounding error of single-precision distances, so that ties reach the exact comparison.
_TOLERANCE = 1e-5
# Standard deviations allowed by the inner product test per unit of `caution`.
_BOUND_STDDEVS = 1.25


@dataclass(frozen=True)
class IndexLayout:
    """Parameters that map vectors to rotated column blocks and inverted lists."""

    longest: float
    rotation: np.ndarray
    centroids: np.ndarray
    n_blocks: int

    def place(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        extra_coordinate = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
        return (np.column_stack([scaled, extra_coordinate]) @ self.rotation).astype(
            np.float32
        )

    def aim(self, queries: np.ndarray) -> np.ndarray:
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True) @ self.rotation[:-1]
        ).astype(np.float32)

    def blocks(self, points: np.ndarray) -> list[np.ndarray]:
        return [
            np.ascontiguousarray(block)
            for block in np.array_split(points, self.n_blocks, axis=1)
        ]


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. `rows` holds (vec_id, list, embedding, block_0, block_1, ...) for every valid vector."""

    rows: DataFrame
    layout: IndexLayout
    list_sizes: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.layout.rotation) - 1

    def save(self, path: str) -> None:
        """Write the index to a new directory. The layout is written last, so its absence marks an incomplete write."""
        materialize(self.rows, f"{path}/rows")
        write_arrays(
            self.rows.sparkSession,
            f"{path}/layout",
            list_sizes=self.list_sizes,
            **vars(self.layout),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        saved = read_arrays(spark, f"{path}/layout")
        layout = IndexLayout(
            saved["longest"].item(),
            saved["rotation"],
            saved["centroids"],
            saved["n_blocks"].item(),
        )
        return cls(spark.read.parquet(f"{path}/rows"), layout, saved["list_sizes"])


def build_index(
    vectors: DataFrame, n_lists: int | None = None, block_width: int = 32, seed: int = 0
) -> VectorIndex:
    """Build an IVF index of `vectors` (vec_id, embedding), training k-means on a bounded sample.

    A vector is skipped if it is null or zero, has no id, contains a null or non-finite value, or does not have the most
    common dimensionality; the last case logs a warning with the count. Duplicate ids keep the greatest valid vector.
    Other columns are ignored. `n_lists` defaults to sqrt(n). Raises `InputError` if the requested `n_lists` would leave
    fewer than four sample vectors per list.
    """
    spark = vectors.sparkSession
    limit_arrow_batch_size(spark)
    valid_df = _filter_valid_vectors(vectors)
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    size_stats = valid_df.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("rows"), F.max(norm)
    )
    most_common = (
        size_stats.selectExpr("*", "sum(rows) OVER () - rows")
        .orderBy(F.desc("rows"), "size")
        .first()
    )
    dimensions, n_rows, max_norm, n_skipped = most_common or (1, 0, 1.0, 0)
    if n_skipped:
        _log.warning(
            "%d vectors do not have %d dimensions and are not indexed",
            n_skipped,
            dimensions,
        )
    valid_df = valid_df.filter(F.size("embedding") == dimensions)

    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions + 1, dimensions + 1))
    )[0]
    n_blocks = -(-(dimensions + 1) // block_width)
    max_lists = max(1, min(n_rows, MAX_SAMPLE_ELEMENTS // dimensions) // 4)
    if n_lists and n_lists > max_lists:
        raise InputError(
            f"These vectors can place {max_lists:,} lists, not {n_lists:,}"
        )
    n_lists = n_lists or min(max(1, round(n_rows**0.5)), max_lists)
    sample = _sample_vectors(
        valid_df,
        min(SAMPLE_VECTORS_PER_LIST * n_lists, MAX_SAMPLE_ELEMENTS // dimensions),
        seed,
    )
    sample_points = IndexLayout(max_norm, rotation, rotation[:1], n_blocks).place(
        _to_matrix(sample["embedding"], dimensions)
    )
    layout = IndexLayout(
        max_norm, rotation, _spherical_kmeans(sample_points, n_lists), n_blocks
    )
    layout_bc = share(spark, layout)

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = layout_bc.value.place(_to_matrix(batch["embedding"], dimensions))
            batch = batch.append_column(
                "list",
                pa.array(
                    _nearest_centroids(points, layout_bc.value.centroids, 1)[:, 0]
                ),
            )
            for i, block in enumerate(layout_bc.value.blocks(points)):
                offsets = np.arange(0, block.size + 1, block.shape[1], dtype=np.int32)
                batch = batch.append_column(
                    f"block_{i}", pa.ListArray.from_arrays(offsets, block.ravel())
                )
            yield batch

    block_schema = ", ".join(f"block_{i} array<float>" for i in range(n_blocks))
    rows = materialize(
        valid_df.mapInArrow(
            assign_lists,
            f"vec_id long, embedding array<double>, list long, {block_schema}",
        )
    )
    sizes = rows.groupBy("list").count().toArrow()
    return VectorIndex(
        rows,
        layout,
        np.bincount(sizes["list"], sizes["count"], len(layout.centroids)).astype(
            np.int64
        ),
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int | None = None,
    target_recall: float = 0.96,
    caution: float = 2.1,
    queries_per_task: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Return the approximate top-k matches (query_id, rank, vec_id, score) for each of `queries` (vec_id, embedding).

    `score` is the inner product of the original vectors in double precision; ties go to the smaller vec_id, and a
    query never matches its own id. Invalid queries, as defined in `build_index`, have no matches. Each query scans its
    `probes` nearest lists, and more if those hold too few vectors. `probes` defaults to the smallest value at which
    sample queries reach `target_recall` against brute force. Higher `caution` prunes candidates less aggressively.

    Lists are concatenated and split into equal-sized shards, so a large list spans several. A query is routed only to
    shards containing a list that it probes, and a hot shard is replicated for each group of queries. The search runs
    in two passes: the k-th best score from a query's nearest lists is the pruning threshold for its remaining lists.
    """
    spark = queries.sparkSession
    sizes = index.list_sizes
    dimensions = index.dimensions
    if not sizes.sum():
        return _select_top_k(spark.createDataFrame([], _MATCH_SCHEMA), k)
    limit_arrow_batch_size(spark)
    queries = materialize(
        _filter_valid_vectors(queries).filter(F.size("embedding") == dimensions)
    )
    probes = probes or _calibrate_probes(index, queries, k, target_recall)
    shard_rows = (
        int(
            min(
                ELEMENTS_PER_SHARD // dimensions,
                sizes.sum() // spark.sparkContext.defaultParallelism,
            )
        )
        + 1
    )
    offsets = lengths_to_offsets(sizes)
    layout_bc = share(spark, index.layout)

    list_start, list_size = (
        F.get(F.lit(values), F.col("list").cast("int")) for values in (offsets, sizes)
    )
    sharded = index.rows.withColumn(
        "shard",
        F.floor((list_start + F.pmod(F.xxhash64("vec_id"), list_size)) / shard_rows),
    )

    def scan_shard(shard_queries: pa.Table, shard: pa.Table) -> pa.Table:
        return ShardScan(shard_queries, shard, layout_bc.value, k, caution).matches()

    def probe_lists(query_df: DataFrame, start: int, stop: int) -> DataFrame:
        """Return matches from the lists covered by the first `stop` probes but not by the first `start` probes."""

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tiles = slice_batches(batches, _TILE_ROWS)
            return (
                _route_queries(
                    tile, layout_bc.value, offsets, shard_rows, (start, stop), k
                )
                for tile in tiles
            )

        routed = materialize(
            query_df.mapInArrow(
                route_batches,
                f"{query_df.schema.toDDL()}, shard long, lists array<long>",
            )
        )
        salt_counts = materialize(
            routed.groupBy("shard").agg(
                F.ceil(F.count("*") / queries_per_task).alias("turns")
            )
        )
        routed = join_skewed(routed, salt_counts, "shard", "turns").withColumn(
            "turn", F.pmod(F.xxhash64("vec_id"), "turns")
        )
        replicas = sharded.join(salt_counts, "shard").withColumn(
            "turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
        )
        cogrouped = (
            routed.drop("turns")
            .groupBy("shard", "turn")
            .cogroup(replicas.drop("turns").groupBy("shard", "turn"))
        )
        return cogrouped.applyInArrow(scan_shard, _MATCH_SCHEMA)

    initial_probes = math.ceil(probes * INITIAL_PROBE_FRACTION)
    initial_matches = materialize(
        _select_top_k(probe_lists(queries, 0, initial_probes), k)
    )
    thresholds = initial_matches.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS to_beat"
    )
    remaining_matches = probe_lists(
        queries.join(thresholds, "vec_id"), initial_probes, probes
    )
    return _select_top_k(remaining_matches.unionByName(initial_matches.drop("rank")), k)


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    sample_size: int = 1000,
) -> float:
    """Return recall@k of `results` for up to `sample_size` queries, against a brute-force search of all rows."""
    sample = _sample_vectors(
        _filter_valid_vectors(queries).filter(F.size("embedding") == index.dimensions),
        sample_size,
        seed=1,
    )
    joined = (
        _exact_top_k(index, sample, k)
        .select("query_id", "vec_id")
        .join(results, ["query_id", "vec_id"], "left")
    )
    hits, total = joined.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


class ShardScan:
    """Scans the probed lists of one shard for the queries routed to it, keeping a running top-k per query."""

    def __init__(
        self,
        queries: pa.Table,
        shard: pa.Table,
        layout: IndexLayout,
        k: int,
        caution: float,
    ):
        self.visitors = queries
        self.shard = shard.sort_by([("list", "ascending"), ("vec_id", "ascending")])
        self.query_ids, self.ids = (
            queries["vec_id"].to_numpy(),
            self.shard["vec_id"].to_numpy(),
        )
        self.queries, self.vectors = (
            _to_matrix(t["embedding"], len(layout.rotation) - 1)
            for t in (queries, self.shard)
        )
        self.query_blocks = layout.blocks(layout.aim(self.queries))
        widths = [block.shape[1] for block in self.query_blocks]
        self.blocks = [
            _to_matrix(self.shard[f"block_{i}"], width)
            for i, width in enumerate(widths)
        ]
        # Limit on a candidate's partial squared distance after each block, as a fraction of the k-th best.
        dims_seen = np.cumsum(widths)
        self.allowance = np.minimum(
            1, dims_seen / dims_seen[-1] * (1 + caution / np.sqrt(dims_seen)) ** 2
        )
        self.seen_share = dims_seen / dims_seen[-1]
        self.leeway = (
            _BOUND_STDDEVS
            * caution
            * np.sqrt(self.seen_share * (1 - self.seen_share) / dims_seen[-1])
        )
        self.query_squares, self.row_squares = (
            np.cumsum([np.square(block).sum(axis=1) for block in blocks], axis=0)
            for blocks in (self.query_blocks, self.blocks)
        )
        self.full_score = np.hypot.reduce(np.abs(self.queries), axis=1) * layout.longest
        self.best = _TopK(len(queries), k)
        has_threshold = "to_beat" in queries.column_names
        self.to_beat = (
            queries["to_beat"].to_numpy()
            if has_threshold
            else np.full(len(queries), -np.inf)
        )

    def matches(self) -> pa.Table:
        list_ids = self.shard["list"].to_numpy()
        probed = self.visitors["lists"].combine_chunks()
        probe_queries = probed.value_parent_indices().to_numpy()
        probed_ids = probed.flatten().to_numpy()
        for list_id in np.unique(probed_ids):
            (begin, end), list_queries = (
                np.searchsorted(list_ids, [list_id, list_id + 1]),
                probe_queries[probed_ids == list_id],
            )
            for start in range(begin, end, _TILE_ROWS):
                for query_tile in np.array_split(
                    list_queries, len(list_queries) // _TILE_ROWS + 1
                ):
                    query_idx, row_idx = self.survivors(
                        query_tile, slice(start, min(end, start + _TILE_ROWS))
                    )
                    scores = _paired_dot_products(
                        self.queries, query_idx, self.vectors, row_idx
                    )
                    self.best.offer(query_idx, self.ids[row_idx], scores)
        return self.best.as_table(self.query_ids)

    def survivors(
        self, query_idx: np.ndarray, rows: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) index pairs that pass both pruning tests. Later blocks skip pairs already pruned."""
        cosine = (
            np.maximum(self.best.scores[query_idx, -1], self.to_beat[query_idx])
            / self.full_score[query_idx]
        )
        max_distance = np.outer(self.allowance, 2 - 2 * cosine) + _TOLERANCE
        min_product = (
            np.outer(self.seen_share, cosine)
            - np.outer(self.leeway, np.hypot(1, cosine.clip(-1, 1)))
            - _TOLERANCE
        )

        def is_within_bounds(
            block: int, product: np.ndarray, tile_pos: np.ndarray, row_idx: np.ndarray
        ) -> np.ndarray:
            distance = (
                self.query_squares[block, query_idx[tile_pos]]
                + self.row_squares[block, row_idx]
                - 2 * product
            )
            return (distance <= max_distance[block, tile_pos]) & (
                product >= min_product[block, tile_pos]
            )

        tile_pos, row_idx = np.ogrid[: len(query_idx), rows]
        product = self.query_blocks[0][query_idx] @ self.blocks[0][rows].T
        tile_pos, row_idx = np.nonzero(
            is_within_bounds(0, product, tile_pos, row_idx)
            & (self.query_ids[query_idx, None] != self.ids[rows])
        )
        product, row_idx = product[tile_pos, row_idx], rows.start + row_idx
        for block in range(1, len(self.blocks)):
            product += _paired_dot_products(
                self.query_blocks[block],
                query_idx[tile_pos],
                self.blocks[block],
                row_idx,
            )
            keep_mask = is_within_bounds(block, product, tile_pos, row_idx)
            product, tile_pos, row_idx = (
                product[keep_mask],
                tile_pos[keep_mask],
                row_idx[keep_mask],
            )
        return query_idx[tile_pos], row_idx


class _TopK:
    """Running top-k matches per query, sorted by descending score."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.zeros((n_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        kth_score = self.scores[query_idx, -1]
        kth_id = self.ids[query_idx, -1]
        is_better = (scores > kth_score) | (scores == kth_score) & (ids < kth_id)
        updated = np.unique(query_idx[is_better])
        k = self.ids.shape[1]
        query_idx = np.append(np.repeat(updated, k), query_idx[is_better])
        ids = np.append(self.ids[updated], ids[is_better])
        scores = np.append(self.scores[updated], scores[is_better])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = scores[top_idx], ids[top_idx]

    def as_table(self, query_ids: np.ndarray) -> pa.Table:
        filled = np.nonzero(self.scores > -np.inf)
        return pa.table(
            {
                "query_id": query_ids[filled[0]],
                "vec_id": self.ids[filled],
                "score": self.scores[filled],
            }
        )


def _paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each pair of rows, in chunks to limit memory use."""
    products = np.empty(len(left_rows), left.dtype)
    chunk_size = 2**16 // left.shape[1] + 1
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = (
            left.take(left_rows[chunk], axis=0) * right.take(right_rows[chunk], axis=0)
        ).sum(axis=1)
    return products


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).dropna()
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return deduplicate_by_id(
        rows.filter(is_finite & F.exists("embedding", lambda value: value != 0)),
        "vec_id",
        "embedding",
    )


def _sample_vectors(vectors: DataFrame, n_rows: int, seed: int) -> pa.Table:
    """Collect a deterministic sample. Only ids are ranked, and the row limit makes them safe to broadcast."""
    rank = F.xxhash64("vec_id", F.lit(seed)).alias("rank")
    sampled_ids = vectors.select("vec_id", rank).orderBy("rank").limit(n_rows)
    return (
        vectors.join(F.broadcast(sampled_ids), "vec_id")
        .toArrow()
        .sort_by("rank")
        .drop_columns("rank")
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(-1, width)


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each point's `count` nearest centroids by cosine similarity, nearest first."""
    tiles = (
        tile @ centroids.T
        for tile in np.array_split(points, len(points) // _TILE_ROWS + 1)
    )
    if count == 1:
        return np.concatenate([tile.argmax(axis=1, keepdims=True) for tile in tiles])
    return np.concatenate(
        [np.argsort(-tile, axis=1, kind="stable")[:, :count] for tile in tiles]
    )


def _spherical_kmeans(points: np.ndarray, n_lists: int) -> np.ndarray:
    distinct_idx = np.sort(
        np.unique(points[: 4 * n_lists], axis=0, return_index=True)[1]
    )
    centroids = points[distinct_idx[:n_lists]]
    for _ in range(_KMEANS_STEPS if len(points) else 0):
        assignments = _nearest_centroids(points, centroids, 1)[:, 0]
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _route_queries(
    queries: pa.RecordBatch,
    layout: IndexLayout,
    offsets: np.ndarray,
    shard_rows: int,
    probes: tuple[int, int],
    k: int,
) -> pa.RecordBatch:
    """Return one row per (query, shard) pair needed to scan the probe range `probes`, given as (start, stop)."""
    query_points = layout.aim(
        _to_matrix(queries["embedding"], len(layout.rotation) - 1)
    )
    order = _nearest_centroids(query_points, layout.centroids, len(layout.centroids))
    sizes = np.diff(offsets)[order]
    needs_candidates = np.cumsum(sizes, axis=1) - sizes <= k
    scanned, required = (
        (np.arange(order.shape[1]) < count) | (needs_candidates & (count > 0))
        for count in probes
    )
    query_idx, probe_rank = np.nonzero(required & ~scanned & (sizes > 0))
    list_ids = order[query_idx, probe_rank]
    first_shard = offsets[list_ids] // shard_rows
    n_shards = (offsets[list_ids + 1] - 1) // shard_rows - first_shard + 1
    route_keys = concat_ranges(first_shard, n_shards) * len(queries) + np.repeat(
        query_idx, n_shards
    )
    list_ids = np.repeat(list_ids, n_shards)
    distinct_keys, counts = np.unique(route_keys, return_counts=True)
    grouped = pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32),
        list_ids[np.argsort(route_keys, kind="stable")],
    )
    shard, query_idx = np.divmod(distinct_keys, len(queries))
    return (
        queries.take(query_idx)
        .append_column("shard", pa.array(shard))
        .append_column("lists", grouped)
    )


def _calibrate_probes(
    index: VectorIndex, queries: DataFrame, k: int, target_recall: float
) -> int:
    """Return the number of probes that sample queries need to cover `target_recall` of their exact top-k."""
    sample = _sample_vectors(queries, CALIBRATION_QUERIES, seed=0).sort_by("vec_id")
    layout = index.layout
    ground_truth = (
        index.rows.join(F.broadcast(_exact_top_k(index, sample, k)), "vec_id")
        .select("query_id", "list")
        .toArrow()
    )
    if not len(ground_truth):
        return 1
    order = _nearest_centroids(
        layout.aim(_to_matrix(sample["embedding"], index.dimensions)),
        layout.centroids,
        len(layout.centroids),
    )
    probe_ranks = (
        1
        + np.argsort(order, axis=1)[
            np.searchsorted(sample["vec_id"], ground_truth["query_id"]),
            ground_truth["list"],
        ]
    )
    probes = int(np.quantile(probe_ranks, target_recall, method="higher"))
    _log.info(
        "%d of %d lists hold %.3f of the true neighbours",
        probes,
        order.shape[1],
        np.mean(probe_ranks <= probes),
    )
    return probes


def _exact_top_k(index: VectorIndex, query_sample: pa.Table, k: int) -> DataFrame:
    """Compute the exact top-k matches for a bounded set of queries by brute force."""
    dimensions = index.dimensions
    queries_bc = share(
        index.rows.sparkSession,
        (
            query_sample["vec_id"].to_numpy(),
            _to_matrix(query_sample["embedding"], dimensions),
        ),
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = queries_bc.value
        top_k = _TopK(len(queries), k)
        for tile in slice_batches(batches, _TILE_ROWS):
            ids = tile["vec_id"].to_numpy()
            scores = queries @ _to_matrix(tile["embedding"], dimensions).T
            query_idx, row_idx = np.nonzero(
                (scores >= top_k.scores[:, -1:]) & (query_ids[:, None] != ids)
            )
            top_k.offer(query_idx, ids[row_idx], scores[query_idx, row_idx])
        yield from top_k.as_table(query_ids).to_batches()

    return _select_top_k(
        index.rows.select("vec_id", "embedding").mapInArrow(
            score_partition, _MATCH_SCHEMA
        ),
        k,
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
