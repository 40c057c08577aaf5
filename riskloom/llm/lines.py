"""Incremental, reversible line-level deduplication across documents.

A line's key is the line with surrounding whitespace stripped and A-Z lower-cased, stored as a 128-bit digest.
A key of at least `min_chars` characters is a duplicate if it occurs in two or more documents. The matching lines are
kept only in the key's owner, which is the document with the smallest id.
"""

import uuid
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import flatten_bytes, limit_arrow_batch_size
from riskloom.llm.corpus import (
    deduplicate_by_id,
    temp_column_name,
    text_bytes,
    expand_struct,
)
from riskloom.llm.cuckoo import CuckooFilter, FilterFullError
from riskloom.llm.skew import join_skewed
from riskloom.llm.storage import materialize
from riskloom.sources.outputs import JsonDocument

MIN_CHARS = 10
REFERENCES_PER_TASK = 1_000_000
_MIN_SHARDS = 32


class _DeltaLayer(NamedTuple):
    """One incremental update to an index.

    `withdrawn` holds tombstones that invalidate a document's references in earlier layers, and `references` holds the
    new ones. Counts and filters are stored only for shards in which a count changed.
    """

    withdrawn: DataFrame
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    def write(self, path: str) -> str:
        """Write the tables to a new directory under `path` and return its name."""
        layer_dir = f"layer-{_new_name()}"
        for table_name, df in self._asdict().items():
            materialize(df, f"{path}/{layer_dir}/{table_name}")
        return layer_dir


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a corpus. Each update returns a new index and leaves this one usable.

    An update appends a delta to `layers`, whose size scales with the update rather than the corpus. Layers are merged
    on read with a join, so call `compacted` once many have accumulated.
    """

    layers: dict[str, _DeltaLayer]
    shards: int
    min_chars: int

    @classmethod
    def of(
        cls, docs: DataFrame, min_chars: int = MIN_CHARS, shards: int | None = None
    ) -> "LineIndex":
        """Build an index from `docs`. Set `shards` (one per million lines) if it will grow many times larger."""
        references = materialize(_extract_line_references(docs, min_chars))
        index = cls(
            {},
            shards or max(_MIN_SHARDS, references.count() // REFERENCES_PER_TASK),
            min_chars,
        )
        counts = materialize(_find_duplicate_keys(references))
        empty_df = references.limit(0)
        filters = index._updated(
            empty_df.selectExpr("0 AS shard", "key AS cuckoo"),
            _find_duplicate_keys(empty_df),
            counts,
        )
        return index._with(
            _DeltaLayer(empty_df.select("doc_id"), references, counts, filters)
        )

    @cached_property
    def references(self) -> DataFrame:
        """(key, doc_id): one row for each key in each document."""
        df = self._stacked("references")
        if len(self.layers) > 1:
            tombstones = (
                self._stacked("withdrawn")
                .groupBy("doc_id")
                .agg(F.max("layer").alias("valid_from"))
            )
            df = df.join(tombstones, "doc_id", "left").filter(
                "layer >= coalesce(valid_from, 0)"
            )
        return df.select("key", "doc_id")

    @cached_property
    def counts(self) -> DataFrame:
        """(key, holders, owner): the exact reference count of every duplicate key."""
        return self._current(
            self._stacked("counts").withColumn("shard", self._shard())
        ).drop("shard")

    @cached_property
    def filters(self) -> DataFrame:
        """(shard, cuckoo): a cuckoo filter of the duplicate keys in each shard.

        A key is inserted when its count rises to two and deleted when it falls to one. Most lines are unique and are
        rejected by the filter.
        """
        return self._current(self._stacked("filters"))

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Upsert documents by id. Only keys in their old or new versions are affected."""
        return self._changed(
            docs.select("doc_id"),
            materialize(_extract_line_references(docs, self.min_chars)),
        )

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Delete documents by `doc_id`, reassigning their lines to the next owner. Unknown ids are ignored."""
        return self._changed(doc_ids.select("doc_id"), self.references.limit(0))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Add `kept_text`, `n_lines` and `n_dropped`. Pass documents as inserted; unindexed ones keep all lines."""
        limit_arrow_batch_size(docs.sparkSession)
        keys_col = temp_column_name()
        min_chars = self.min_chars
        duplicates = join_skewed(
            materialize(self._maybe_shared()), self.counts, "key", "holders"
        ).filter("doc_id != owner")
        duplicates = materialize(
            duplicates.groupBy("doc_id").agg(F.collect_list("key").alias(keys_col))
        )

        @F.arrow_udf("kept_text binary, n_lines long, n_dropped long")
        def drop_lines(texts: pa.Array, drop_keys: pa.Array) -> pa.Array:
            rows = [
                _remove_lines(text, keys, min_chars)
                for text, keys in zip(texts.to_pylist(), drop_keys.to_pylist())
            ]
            return pa.array(
                rows,
                pa.struct(
                    {
                        "kept_text": pa.binary(),
                        "n_lines": pa.int64(),
                        "n_dropped": pa.int64(),
                    }
                ),
            )

        result = expand_struct(
            docs.join(duplicates, "doc_id", "left"), drop_lines(text_bytes(), keys_col)
        ).drop(keys_col)
        return result.withColumn("kept_text", F.col("kept_text").cast("string"))

    def compacted(self) -> "LineIndex":
        """Return an equivalent index with all layers merged into one."""
        tables = map(materialize, (self.references, self.counts, self.filters))
        return replace(self, layers={})._with(
            _DeltaLayer(self.references.select("doc_id").limit(0), *tables)
        )

    def save(self, path: str) -> None:
        """Save to `path`, writing only missing layers. An interrupted save leaves the previous index intact."""
        manifest = JsonDocument(self.counts.sparkSession, f"{path}/state")
        saved_dirs = manifest.read()["folders"] if manifest.exists() else {}
        layer_dirs = {
            name: saved_dirs.get(name) or layer.write(path)
            for name, layer in self.layers.items()
        }
        manifest.write(
            {"shards": self.shards, "min_chars": self.min_chars, "folders": layer_dirs}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        manifest = JsonDocument(spark, f"{path}/state").read()
        layers = {
            name: _DeltaLayer(
                *(
                    spark.read.parquet(f"{path}/{layer_dir}/{table}")
                    for table in _DeltaLayer._fields
                )
            )
            for name, layer_dir in manifest["folders"].items()
        }
        return cls(layers, manifest["shards"], manifest["min_chars"])

    def _changed(self, doc_ids: DataFrame, added_refs: DataFrame) -> "LineIndex":
        removed_refs = materialize(self.references.join(doc_ids, "doc_id", "left_semi"))
        tombstones = removed_refs.select("doc_id").distinct()
        references = self.references.join(
            tombstones, "doc_id", "left_anti"
        ).unionByName(added_refs)
        affected_keys = materialize(
            removed_refs.select("key").union(added_refs.select("key")).distinct()
        )
        # Count before joining so hot keys are combined map-side. Spark filters first if it can broadcast `affected_keys`.
        old, new = (
            materialize(counts.join(affected_keys, "key", "left_semi"))
            for counts in (self.counts, _find_duplicate_keys(references))
        )
        shards = materialize(
            old.subtract(new)
            .union(new.subtract(old))
            .select(self._shard().alias("shard"))
            .distinct()
        )
        before, after = (
            counts.withColumn("shard", self._shard())
            .join(shards, "shard", "left_semi")
            .drop("shard")
            for counts in (
                self.counts,
                self.counts.join(affected_keys, "key", "left_anti").unionByName(new),
            )
        )
        after = materialize(after)
        filters = self._updated(
            self.filters.join(shards, "shard", "left_semi"), before, after
        )
        return self._with(_DeltaLayer(tombstones, added_refs, after, filters))

    def _updated(
        self, filters: DataFrame, before: DataFrame, after: DataFrame
    ) -> DataFrame:
        """Update the filters from two count tables: insert keys only in `after` and delete keys only in `before`."""
        before = before.selectExpr("key", "true AS before")
        after = after.selectExpr("key", "true AS after")
        keys = (
            before.join(after, "key", "full")
            .fillna(False)
            .withColumn("shard", self._shard())
        )
        cogrouped = keys.groupBy("shard").cogroup(filters.groupBy("shard"))
        return materialize(
            cogrouped.applyInArrow(_update_cuckoo_filter, "shard int, cuckoo binary")
        )

    def _with(self, layer: _DeltaLayer) -> "LineIndex":
        return replace(self, layers=self.layers | {_new_name(): layer})

    def _stacked(self, table_name: str) -> DataFrame:
        """Union a table across all layers, adding each layer's position as the `layer` column."""
        layer_dfs = (getattr(layer, table_name) for layer in self.layers.values())
        return reduce(
            DataFrame.unionByName,
            (df.withColumn("layer", F.lit(i)) for i, df in enumerate(layer_dfs)),
        )

    def _current(self, df: DataFrame) -> DataFrame:
        """Return the rows of each `shard` from the latest layer that updated it."""
        if len(self.layers) > 1:
            # Safe to broadcast: there is only one row per shard.
            latest_layers = F.broadcast(
                self._stacked("filters")
                .groupBy("shard")
                .agg(F.max("layer").alias("layer"))
            )
            df = df.join(latest_layers, ["shard", "layer"])
        return df.drop("layer")

    def _maybe_shared(self) -> DataFrame:
        """Return the references that pass their shard's filter. Shards with hot keys are salted to reduce skew."""
        references = self.references.withColumn("shard", self._shard())
        rows_per_task = min(REFERENCES_PER_TASK, references.count() / self.shards + 1)
        salts = materialize(
            references.groupBy("shard")
            .count()
            .withColumn("salts", F.ceil(F.col("count") / rows_per_task))
        )
        probes = join_skewed(references, salts, "shard", "count")
        filter_replicas = self.filters.join(salts, "shard")
        probes = probes.selectExpr(
            "shard", "pmod(xxhash64(doc_id), salts) AS salt", "key", "doc_id"
        )
        filter_replicas = filter_replicas.selectExpr(
            "shard", "explode(sequence(0, salts - 1)) AS salt", "cuckoo"
        )
        cogrouped = probes.groupBy("shard", "salt").cogroup(
            filter_replicas.groupBy("shard", "salt")
        )
        return cogrouped.applyInArrow(_probe_cuckoo_filter, "key binary, doc_id long")

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int")


def drop_duplicate_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Deduplicate lines across `docs`, adding `kept_text` (joined by \\n), the original `n_lines` and `n_dropped`.

    A null or empty text counts as one empty line. Lines repeated only within one document are kept, and an owner keeps
    all its copies. Rows with the same id are deduplicated, keeping the greatest text. Rows without an id are not
    indexed and keep all their lines.
    """
    docs = deduplicate_by_id(docs)
    return LineIndex.of(docs, min_chars).deduplicate(docs)


def _new_name() -> str:
    return uuid.uuid4().hex[:12]


def _hash_line(line: bytes, min_chars: int) -> bytes | None:
    normalised = line.strip().lower()
    is_long_enough = (
        len(normalised) >= 4 * min_chars
        or len(normalised.decode(errors="replace")) >= min_chars
    )
    return xxhash.xxh3_128_digest(normalised) if is_long_enough else None


def _remove_lines(
    text: bytes, drop_keys: list[bytes] | None, min_chars: int
) -> tuple[bytes, int, int]:
    lines = text.split(b"\n")
    drop_set = set(drop_keys or ())
    kept_lines = (
        [line for line in lines if _hash_line(line, min_chars) not in drop_set]
        if drop_set
        else lines
    )
    return b"\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def _extract_line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("array<binary>")
    def hash_lines(texts: pa.Array) -> pa.Array:
        keys = [
            {_hash_line(line, min_chars) for line in text.split(b"\n")} - {None}
            for text in texts.to_pylist()
        ]
        return pa.array(map(sorted, keys), pa.list_(pa.binary()))

    valid_docs = deduplicate_by_id(docs.select("doc_id", "text")).filter(
        F.col("doc_id").isNotNull()
    )
    return valid_docs.select(
        F.explode_outer(hash_lines(text_bytes())).alias("key"),
        F.col("doc_id").cast("long"),
    ).dropna()


def _find_duplicate_keys(references: DataFrame) -> DataFrame:
    counts = references.groupBy("key").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("owner")
    )
    return counts.filter("holders > 1")


def _key_hashes(table: pa.Table) -> np.ndarray:
    return flatten_bytes(table["key"].combine_chunks())[0].view("<i8")[::2]


def _update_cuckoo_filter(
    shard: tuple[pa.Scalar], keys: pa.Table, old: pa.Table
) -> pa.Table:
    keys = keys.sort_by("key")
    hashes = _key_hashes(keys)
    was_duplicate = keys["before"].to_numpy()
    is_duplicate = keys["after"].to_numpy()
    cuckoo = (
        CuckooFilter(old["cuckoo"][0].as_py())
        if len(old)
        else CuckooFilter.holding(hashes[:0])
    )
    try:
        cuckoo.delete(hashes[was_duplicate & ~is_duplicate]).insert(
            hashes[is_duplicate & ~was_duplicate]
        )
    except FilterFullError:
        cuckoo = CuckooFilter.holding(hashes[is_duplicate])
    return pa.table(
        {
            "shard": pa.array([shard[0].as_py()], pa.int32()),
            "cuckoo": [cuckoo.to_bytes()],
        }
    )


def _probe_cuckoo_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    probes = probes.select(["key", "doc_id"])
    if not len(filters):
        return probes.slice(0, 0)
    return probes.filter(
        CuckooFilter(filters["cuckoo"][0].as_py()).contains(_key_hashes(probes))
    )
