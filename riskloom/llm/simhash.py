"""Near-duplicate grouping with 64-bit SimHash, using the pigeonring principle for candidate generation.

Split a fingerprint into d + 1 segments arranged in a ring. If two fingerprints differ in at most d bits, there is a
segment from which every chain of l consecutive segments contains at most l * d / (d + 1) of the differing bits (Qin
and Xiao, "Pigeonring", 2018). Short chains form the shuffle keys, and longer ones prune candidates within a bucket.
The chains used as keys grow with the number of fingerprints, so that buckets stay small.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import limit_arrow_batch_size, concat_ranges, rebatch_by_group
from riskloom.llm.components import EDGE_SCHEMA, contract_to_stars, connected_components
from riskloom.llm.corpus import deduplicate_by_id, text_bytes
from riskloom.llm.skew import join_skewed
from riskloom.llm.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_ROWS_PER_CELL = 512
_SEED = 42
_SLICES_PER_SEGMENT = 3
# Keys are made long enough that at most this many fingerprints share a bucket by chance.
_MAX_RANDOM_COLLISIONS = 64
_SHINGLES_PER_BATCH = 2**15
_PAIRS_PER_BATCH = 2**19


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = MAX_ROWS_PER_CELL,
) -> DataFrame:
    """Return one row (doc_id, fingerprint, component_id) for each row of `docs`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, with no false negatives.
    `component_id` is the smallest id in the row's connected component, including its own. Null, empty and blank texts
    have fingerprint 0 and are matched like any other. Duplicate rows produce duplicate results. A row with a null id
    is matched too, but never supplies the component id. Other columns are ignored. Texts are read once and never
    shuffled, and fingerprints are deduplicated before the search.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    fingerprints = materialize(
        docs.select("doc_id", simhash_udf(text_bytes()).alias("fingerprint"))
    )
    by_fingerprint = fingerprints.groupBy("fingerprint")
    distinct = materialize(
        by_fingerprint.agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance, cell_rows)
    )
    roots = roots.toDF("fingerprint", "root").union(
        roots.select("root", "root").distinct()
    )
    # Exclude singleton fingerprints from the remaining steps.
    grouped = distinct.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    grouped = materialize(grouped.withColumn("root", F.coalesce("root", "fingerprint")))
    components = materialize(
        grouped.groupBy("root").agg(
            F.min("first_id").alias("component_id"), F.count("*").alias("members")
        )
    )
    members = materialize(
        join_skewed(grouped, components, "root", "members").select(
            "fingerprint", "copies", "component_id"
        )
    )
    labeled = join_skewed(fingerprints, members, "fingerprint", "copies", "left")
    return labeled.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Duplicate ids resolve to the row with the greatest text. Rows with a null id are kept.
    """
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.limit(0).unionByName(
        docs.join(materialize(duplicate_ids), "doc_id", "left_anti")
    )


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


class SegmentRing:
    """Bit masks for a fingerprint's segments, and blocking keys of which near duplicates share at least one."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < 16:
            raise ValueError("max_distance must lie between 0 and 15")
        self.max_distance = max_distance
        parts = np.array_split(np.arange(64), max(max_distance + 1, 2))
        self.segments = np.array([_bit_mask(part) for part in parts])
        self.slices = np.array(
            [
                list(map(_bit_mask, np.array_split(part, _SLICES_PER_SEGMENT)))
                for part in parts
            ]
        )

    def keys(self, length: int) -> list[tuple[int, int]]:
        """Return (start, mask) pairs such that a chain of `length` segments within its thresholds matches under a mask.

        The first l segments of such a chain contain fewer than l differing bits. Its first segment therefore matches
        exactly, and there is one mask for each combination of slices that the differing bits can fall in.
        """
        choices = combinations(range(length * _SLICES_PER_SEGMENT), length - 1)
        exclusions = [
            list(c)
            for c in choices
            if all(index // _SLICES_PER_SEGMENT > n for n, index in enumerate(c))
        ]
        chains = (
            np.roll(self.slices, -start, axis=0)[:length].ravel()
            for start in range(len(self.segments))
        )
        return [
            (start, int(np.delete(chain, excluded).sum()))
            for start, chain in enumerate(chains)
            for excluded in exclusions
        ]

    def keys_for(self, num_fingerprints: int) -> list[tuple[int, int]]:
        """Return the fewest keys that keep buckets small for `num_fingerprints`. The choice does not affect results."""
        for length in range(2, min(len(self.segments), 4) + 1):
            keys = self.keys(length)
            if (
                num_fingerprints
                * np.mean([0.5 ** (mask % 2**64).bit_count() for _, mask in keys])
                <= _MAX_RANDOM_COLLISIONS
            ):
                break
        return keys

    def close(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that pass the chain thresholds from `starts` and the full distance check."""
        num_segments = len(self.segments)
        candidates = np.arange(len(differences))
        chains = self.segments
        for length in range(2, num_segments):
            chains = chains | np.roll(self.segments, 1 - length)
            distances = _popcount(differences[candidates] & chains[starts[candidates]])
            candidates = candidates[
                distances <= length * self.max_distance // num_segments
            ]
        return candidates[_popcount(differences[candidates]) <= self.max_distance]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = MAX_ROWS_PER_CELL
) -> DataFrame:
    """Return edges (node, other) that connect the distinct `fingerprint` values as all near-duplicate pairs would.

    A bucket with more than `cell_rows` members is salted into cells of about that size, which are searched separately.
    This linear pass connects almost all of a large near-duplicate cluster. Only the members left outside their
    bucket's largest component are then compared with the rest of the bucket. Tasks return spanning stars, not pairs.
    """
    ring = SegmentRing(max_distance)
    masks = ring.keys_for(fingerprints.count())
    key_exprs = (
        f"struct({start} AS start, xxhash64({mask}L, fingerprint & {mask}L) AS bucket)"
        for start, mask in masks
    )
    members = fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(key_exprs)}))"
    )
    hot_buckets = materialize(
        members.groupBy("bucket").count().filter(F.col("count") > cell_rows)
    )
    salt = _bucket_salt(F.ceil(F.coalesce("count", F.lit(1)) / cell_rows))
    with_counts = join_skewed(members, hot_buckets, "bucket", "count", "left")
    edges = _find_edges_in_cells(
        with_counts.withColumns(
            {"cell": F.xxhash64("bucket", salt), "settled": F.lit(False)}
        ),
        ring,
    )
    if hot_buckets.isEmpty():
        return edges
    roots = connected_components(edges)
    hot_members = join_skewed(members, hot_buckets, "bucket", "count").drop("count")
    return roots.toDF("node", "other").union(
        _find_edges_in_cells(
            _assign_unsettled_cells(hot_members, roots, cell_rows), ring
        )
    )


def _assign_unsettled_cells(
    members: DataFrame, roots: DataFrame, cell_rows: int
) -> DataFrame:
    """Assign cells so that each unsettled member shares one with every other member of its bucket.

    Members of a bucket's largest component are `settled`, since an edge between two of them would be redundant.
    Both kinds are salted into blocks, with the unsettled blocks numbered first, and each cell is a pair of blocks.
    """
    members = members.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    members = materialize(members.withColumn("root", F.coalesce("root", "fingerprint")))
    by_bucket = members.groupBy("bucket", "root").count().groupBy("bucket")
    bucket_stats = by_bucket.agg(
        F.max(F.struct("count", "root")).alias("largest"),
        F.sum("count").alias("members"),
    )
    unsettled_blocks = F.ceil((F.col("members") - F.col("largest.count")) / cell_rows)
    settled_blocks = F.ceil(F.col("largest.count") / cell_rows)
    is_settled = F.col("root") == F.col("largest.root")
    block_id = F.when(
        is_settled, unsettled_blocks + _bucket_salt(settled_blocks)
    ).otherwise(_bucket_salt(unsettled_blocks))
    num_replicas = F.when(is_settled, unsettled_blocks).otherwise(
        unsettled_blocks + settled_blocks
    )
    pending = join_skewed(
        members, materialize(bucket_stats), "bucket", "members"
    ).filter(unsettled_blocks > 0)
    replicated = pending.withColumn(
        "met", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    cell = F.xxhash64("bucket", F.least(block_id, "met"), F.greatest(block_id, "met"))
    return replicated.withColumns({"cell": cell, "settled": is_settled})


def _bucket_salt(num_salts: Column) -> Column:
    """Return a salt that varies by bucket, so a fingerprint is compared with different members in each bucket."""
    return F.pmod(F.xxhash64("bucket", "fingerprint"), F.greatest(num_salts, F.lit(1)))


def _find_edges_in_cells(members: DataFrame, ring: SegmentRing) -> DataFrame:
    """Return star edges spanning the near-duplicate pairs in each `cell`, skipping pairs of two `settled` members."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "cell"):
            cell, settled, start, fingerprint = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            stars = fingerprint[:0], fingerprint[:0]
            for left, right in _iter_candidate_pairs(cell, settled):
                matches = ring.close(
                    fingerprint[left] ^ fingerprint[right], start[left]
                )
                stars = contract_to_stars(
                    np.append(stars[0], fingerprint[left[matches]]),
                    np.append(stars[1], fingerprint[right[matches]]),
                )
            yield pa.record_batch(list(stars), ["node", "other"])

    cells = members.select("cell", "settled", "start", "fingerprint").repartition(
        "cell"
    )
    return cells.sortWithinPartitions("cell", "settled").mapInArrow(
        find_edges, EDGE_SCHEMA
    )


def _iter_candidate_pairs(
    cell: np.ndarray, settled: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate pairs in bounded chunks. Rows must be sorted by cell, settled members last."""
    rows = np.arange(len(cell))
    pair_counts = np.where(
        settled, 0, np.searchsorted(cell, cell, side="right") - rows - 1
    )
    for chunk in np.split(
        rows, np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIRS_PER_BATCH)) + 1
    ):
        yield np.repeat(chunk, pair_counts[chunk]), concat_ranges(
            chunk + 1, pair_counts[chunk]
        )


def _bit_mask(bits: np.ndarray) -> np.int64:
    return np.bitwise_or.reduce(np.int64(1) << bits)


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
