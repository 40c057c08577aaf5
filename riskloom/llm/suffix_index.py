"""An incremental index of long repeated substrings, stored as a logarithmic number of sparse suffix arrays.

Every window of `length` bytes selects one suffix within it based only on its content (a minimizer), so identical
windows select the same suffix, and sampling about one suffix in 35 covers all windows. A suffix array holds the
sampled suffixes sorted by their first `depth` bytes, hash-sharded the same way at every level. Each new batch gets its
own array, which is merge-joined against the existing levels shard by shard. Levels of equal size are merged, as in an
LSM tree, so n batches produce at most log2(n) + 2 levels, and a stored suffix is never shuffled again.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import flatten_bytes, limit_arrow_batch_size
from riskloom.llm.corpus import text_bytes
from riskloom.llm.skew import join_skewed
from riskloom.llm.storage import read_bucketed, materialize, write_bucketed
from riskloom.sources.outputs import JsonDocument
from riskloom.workspace import delete_allocated_folder, allocate_folder

MATCH_BYTES = 100
SORTED_BYTES = 32

# A run of `windows` consecutive windows, beginning at `start`, that all selected the suffix at `start` + `lead`.
_MATCH_SCHEMA = "doc_id long, start int, windows short, lead short"
# `copy` is 0 unless the task has recently seen the prefix, in which case it is a salt that spreads out hot prefixes.
# `repeated` marks a prefix with a known duplicate. The `head` row represents all equal prefixes in its level.
_ENTRY_SCHEMA = f"prefix binary, copy int, repeated boolean, {_MATCH_SCHEMA}"
_LEVEL_SCHEMA = f"{_ENTRY_SCHEMA}, head boolean"
_LOCATION_COLUMNS = ("doc_id", "start", "windows", "lead")
_KEY_COLUMNS = ("prefix", "copy")
_NUM_SALTS = 2**20
_WINDOWS_AT_ONCE = 2**15
# 2^64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SuffixIndex:
    """A suffix index stored in `folder`, created with the given settings if it does not already exist.

    A batch is committed only once its files are fully written, so an interrupted run can resume from the same folder
    with the next batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shards: int,
        length: int = MATCH_BYTES,
        depth: int = SORTED_BYTES,
    ):
        if not 8 <= depth <= length < 2**15:
            raise ValueError("A suffix index needs 8 <= depth <= length < 32768")
        self.spark = spark
        self.folder = folder
        self._record = JsonDocument(spark, f"{folder}/state")
        initial_state = {
            "shards": shards,
            "length": length,
            "depth": depth,
            "levels": [],
            "matches": [],
        }
        self._state = self._record.read() if self._record.exists() else initial_state
        self.shards, self.length, self.depth = (
            self._state[name] for name in ("shards", "length", "depth")
        )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [size for _, size in self._state["levels"]]

    def add(self, docs: DataFrame) -> DataFrame:
        """Index documents with new, distinct ids and return the matches relevant to them, including earlier ones."""
        self._merge_equal_levels()
        new_level = self._write(self._suffix_array(docs))
        name = f"matches-{uuid.uuid4().hex[:12]}"
        new_matches = materialize(self._merge_scan(new_level), f"{self.folder}/{name}")
        self._commit(
            levels=[*self._state["levels"], (new_level, 1)],
            matches=[*self._state["matches"], name],
        )
        matches = self.matches()
        affected_buckets = (
            matches.groupBy("bucket")
            .count()
            .join(new_matches.select("bucket").distinct(), "bucket")
        )
        return join_skewed(matches, affected_buckets, "bucket", "count").drop("count")

    def matches(self) -> DataFrame:
        """Return every run of windows whose suffix shares a `depth`-byte prefix with another; `bucket` is its hash.

        All occurrences of a repeated window, including the first, lie in runs of the same bucket.
        """
        paths = [f"{self.folder}/{name}" for name in self._state["matches"]]
        return (
            self.spark.read.schema(f"bucket long, {_MATCH_SCHEMA}")
            .parquet(*paths)
            .distinct()
        )

    def _suffix_array(self, docs: DataFrame) -> DataFrame:
        entries = _build_entries(docs, self.length, self.depth).repartition(
            self.shards, *_KEY_COLUMNS
        )
        key_window = Window.partitionBy(*_KEY_COLUMNS).orderBy("doc_id", "start")
        has_previous, has_next = (
            offset_fn("copy").over(key_window).isNotNull()
            for offset_fn in (F.lag, F.lead)
        )
        flags = {
            "repeated": F.col("repeated") | has_previous | has_next,
            "head": (F.col("copy") == 0) & ~has_previous,
        }
        return entries.withColumns(flags)

    def _merge_scan(self, new_level: str) -> DataFrame:
        """Return the suffixes repeated within `new_level`, plus both sides of its matches with existing levels."""
        matches = (
            self._read(new_level)
            .filter("repeated")
            .select("prefix", *_LOCATION_COLUMNS)
        )
        for level, _ in self._state["levels"]:
            both_sides = self._in_step(level, new_level, "inner").select(
                "prefix", F.inline(F.array("old", "new"))
            )
            matches = matches.union(
                both_sides.filter("NOT repeated").select("prefix", *_LOCATION_COLUMNS)
            )
        return matches.select(F.xxhash64("prefix").alias("bucket"), *_LOCATION_COLUMNS)

    def _merge_equal_levels(self) -> None:
        """Compact levels of equal size. Deferred until the next batch, so the final batch triggers no compaction."""
        while (
            len(self.level_sizes) > 1 and self.level_sizes[-1] == self.level_sizes[-2]
        ):
            *other_levels, (older, size), (newer, _) = self._state["levels"]
            repeated_expr = "coalesce(old.repeated, new.repeated) OR (old IS NOT NULL AND new IS NOT NULL)"
            location_exprs = (
                f"coalesce(old.{name}, new.{name}) AS {name}"
                for name in _LOCATION_COLUMNS
            )
            joined = self._in_step(older, newer, "full")
            merged = joined.selectExpr(
                *_KEY_COLUMNS,
                f"{repeated_expr} AS repeated",
                *location_exprs,
                "true AS head",
            )
            self._commit(levels=[*other_levels, (self._write(merged), 2 * size)])
            for name in (older, newer):
                delete_allocated_folder(self.spark, f"{self.folder}/{name}")

    def _in_step(self, older: str, newer: str, how: str) -> DataFrame:
        """Sort-merge join the `head` rows of two levels within each shard, pairing `old` and `new` by prefix."""
        old, new = (
            self._read(name)
            .filter("head")
            .select(*_KEY_COLUMNS, F.struct("repeated", *_LOCATION_COLUMNS).alias(side))
            for side, name in (("old", older), ("new", newer))
        )
        return old.join(new.hint("merge"), list(_KEY_COLUMNS), how)

    def _write(self, entries: DataFrame) -> str:
        path = allocate_folder(self.spark, "level", self.folder)
        write_bucketed(entries, path, _KEY_COLUMNS, self.shards)
        return path.rpartition("/")[2]

    def _read(self, name: str) -> DataFrame:
        return read_bucketed(
            self.spark,
            f"{self.folder}/{name}",
            _LEVEL_SCHEMA,
            _KEY_COLUMNS,
            self.shards,
        )

    def _commit(self, **changes) -> None:
        self._record.write(self._state | changes)
        self._state |= changes


def minimizer_offsets(data: np.ndarray, length: int, depth: int) -> np.ndarray:
    """Return the offset within each window of the suffix with the lowest hash. Ties resolve to the leftmost."""
    n_candidates = length - depth + 1
    n_windows = max(0, len(data) - length + 1)
    offsets = np.empty(n_windows, np.int16)
    for start in range(0, n_windows, _WINDOWS_AT_ONCE):
        chunk = data[start + depth - 8 : start + _WINDOWS_AT_ONCE + length - 1]
        positions = np.arange(len(chunk) - 7, dtype=np.uint64)
        minima = (
            sliding_window_view(chunk, 8).view("<u8")[:, 0] * _HASH_MULTIPLIER
        ) >> 16 << 16 | positions
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        offsets[start : start + len(minima)] = (minima & 0xFFFF) - positions[
            : len(minima)
        ]
    return offsets


def _build_entries(docs: DataFrame, length: int, depth: int) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_prefixes = pa.array([], pa.binary(depth))
        for batch in batches:
            data, bounds = flatten_bytes(batch["text"])
            suffix_offsets = minimizer_offsets(data, length, depth)
            edges = np.union1d(
                np.flatnonzero(np.diff(suffix_offsets) != -1) + 1, bounds
            )
            row = np.searchsorted(bounds, edges[:-1], side="right") - 1
            windows = np.minimum(edges[1:], bounds[row + 1] - length + 1) - edges[:-1]
            start, row, windows = (
                values[windows > 0] for values in (edges[:-1], row, windows)
            )
            if not len(start):
                continue
            prefixes = fixed_width_slices(data, start + suffix_offsets[start], depth)
            encoded = prefixes.dictionary_encode()
            codes = encoded.indices.to_numpy()
            doc_ids = batch["doc_id"].to_numpy()[row]
            offsets = start - bounds[row]
            was_common = pc.is_in(encoded.dictionary, common_prefixes).to_numpy(
                zero_copy_only=False
            )
            is_common = was_common | (np.bincount(codes) > 1)
            common_prefixes = encoded.dictionary.filter(is_common)
            is_first = (
                np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
            ) & ~was_common[codes]
            yield pa.record_batch(
                {
                    "prefix": prefixes.cast(pa.binary()),
                    "copy": np.where(
                        is_first, 0, 1 + (doc_ids ^ offsets) % _NUM_SALTS
                    ).astype(np.int32),
                    "repeated": is_common[codes],
                    "doc_id": doc_ids,
                    "start": offsets.astype(np.int32),
                    "windows": windows.astype(np.int16),
                    "lead": suffix_offsets[start],
                }
            )

    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    )
    # `copy` depends on the Arrow batch boundaries, so sort to make them deterministic across task retries.
    return texts.sortWithinPartitions("doc_id").mapInArrow(
        sample_suffixes, _ENTRY_SCHEMA
    )


def fixed_width_slices(data: np.ndarray, starts: np.ndarray, width: int) -> pa.Array:
    """Return the `width`-byte slice of `data` at each offset in `starts`."""
    slices = np.ascontiguousarray(sliding_window_view(data, width)[starts])
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(starts), [None, pa.py_buffer(slices)]
    )
