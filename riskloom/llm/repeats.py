"""Exact, byte-level substring deduplication: remove long passages that occur earlier in the corpus.

The suffix index narrows the corpus down to candidate segments that may contain a duplicate. Only those are compared,
and by their bytes rather than by hashes, so the result is exact.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    flatten_bytes,
    limit_arrow_batch_size,
    concat_ranges,
    slice_batches,
    rebatch_by_group,
)
from riskloom.llm.corpus import (
    compute_id_boundaries,
    deduplicate_by_id,
    temp_column_name,
    text_bytes,
    expand_struct,
)
from riskloom.llm.skew import join_skewed
from riskloom.llm.storage import materialize
from riskloom.llm.suffix_index import (
    MATCH_BYTES,
    SORTED_BYTES,
    SuffixIndex,
    fixed_width_slices,
)
from riskloom.workspace import delete_allocated_folder, allocate_folder

SEGMENTS_PER_BUCKET = 500
# Run widths, in windows, used in successive rounds of splitting the segments of oversized buckets.
_RUN_WIDTHS = (8, 1)
_SEGMENTS_PER_BATCH = 1000
_RUN_SCHEMA = "doc_id long, start int, windows int"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeats(
    docs: DataFrame,
    length: int = MATCH_BYTES,
    batches: int = 3,
    stretches_per_bucket: int = SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a window of `length` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one. Windows are evaluated on
    the original input, may overlap, and never cross documents. The corpus is added to a new index in `batches` id
    ranges, which affects shuffle size but not the result.

    Adds `spans`, the maximal removed byte ranges [start, end), and `kept`, the remaining bytes. A span boundary may
    fall inside a multi-byte character. Null text is treated as empty, and texts shorter than `length` are unchanged.
    Duplicate ids resolve to the row with the greatest text. Rows with a null id match nothing and are kept intact.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs)
    num_shards = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), len(docs.inputFiles())
    )
    num_shards = min(
        num_shards, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    index = SuffixIndex(
        spark,
        allocate_folder(spark, "suffixes"),
        num_shards,
        length,
        min(SORTED_BYTES, length),
    )
    boundaries = compute_id_boundaries(docs, batches)
    doc_id = F.col("doc_id")
    for start_id, end_id in zip(boundaries, [*boundaries[1:], None]):
        index.add(
            docs.filter(
                doc_id >= start_id
                if end_id is None
                else doc_id.between(start_id, end_id - 1)
            )
        )
    matches = materialize(index.matches())
    delete_allocated_folder(spark, index.folder)
    return remove_matched_repeats(docs, matches, length, stretches_per_bucket)


def remove_matched_repeats(
    docs: DataFrame,
    matches: DataFrame,
    length: int,
    stretches_per_bucket: int = SEGMENTS_PER_BUCKET,
) -> DataFrame:
    """Add `spans` and `kept` to the indexed `docs`, given matches from their index.

    With the matches returned by `SuffixIndex.add`, the result is complete for the documents of that batch.
    """
    limit_arrow_batch_size(docs.sparkSession)
    # Segments are deduplicated before the shuffle, keeping the earliest, so thousands of copies add little cost.
    first_runs = _find_first_occurrences(
        _deduplicate_segments(materialize(_extract_segments(docs, matches, length))),
        length,
        stretches_per_bucket,
    )
    runs = matches.select("doc_id", "start", "windows").union(first_runs)
    edges_col = temp_column_name()
    run_edges = F.array("start", F.col("start") + F.col("windows"))
    edges_by_doc = materialize(
        runs.groupBy("doc_id").agg(
            F.flatten(F.collect_list(run_edges)).alias(edges_col)
        )
    )

    @F.arrow_udf("spans array<struct<start long, end long>>, kept binary")
    def remove_spans_udf(texts: pa.Array, edge_lists: pa.Array) -> pa.Array:
        spans = [
            _edges_to_spans(edges.values.to_numpy(), length) if edges.is_valid else []
            for edges in edge_lists
        ]
        kept = pa.array(map(_remove_spans, texts.to_pylist(), spans), pa.binary())
        return pa.StructArray.from_arrays(
            [pa.array(spans, _SPANS_TYPE), kept], ["spans", "kept"]
        )

    return expand_struct(
        docs.join(edges_by_doc, "doc_id", "left"),
        remove_spans_udf(text_bytes(), edges_col),
    ).drop(edges_col)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("doc_id", "start", "lead")).alias("place")
    return materialize(
        segments.groupBy("bucket", "stretch")
        .agg(earliest)
        .select("bucket", "stretch", "place.*")
    )


def _extract_segments(docs: DataFrame, matches: DataFrame, length: int) -> DataFrame:
    """Extract the bytes covered by each matched run of windows, keeping only the earliest copy per Arrow batch."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, row_indices = (
                batch["text"].to_pylist(),
                batch["runs"].value_parent_indices(),
            )
            runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
            runs = runs.append_column(
                "doc_id", batch["doc_id"].take(row_indices)
            ).append_column("row", row_indices)
            runs = runs.sort_by([("doc_id", "descending"), ("start", "descending")])
            locations = zip(
                *(
                    runs[name].to_numpy().tolist()
                    for name in ("row", "start", "windows")
                )
            )
            earliest = {
                texts[row][start : start + n + length - 1]: i
                for i, (row, start, n) in enumerate(locations)
            }
            unique_runs = runs.select(["bucket", "doc_id", "start", "lead"]).take(
                list(earliest.values())
            )
            yield unique_runs.append_column(
                "stretch", pa.array(list(earliest), pa.binary())
            )

    runs = matches.groupBy("doc_id").agg(
        F.collect_list(F.struct("bucket", "start", "windows", "lead")).alias("runs")
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    schema = "bucket long, doc_id long, start int, lead short, stretch binary"
    return texts.join(runs, "doc_id").mapInArrow(extract_partition, schema)


def _find_first_occurrences(
    segments: DataFrame, length: int, stretches_per_bucket: int
) -> DataFrame:
    """Return the runs of windows that have no earlier occurrence.

    The segments of a bucket are compared in a single task. If a bucket is too large, as happens near the ends of a
    very common passage, its segments are split and rebucketed on a longer key, ultimately down to single windows.
    """

    def compare_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(
            slice_batches(batches, _SEGMENTS_PER_BATCH), "bucket"
        ):
            data, bounds = flatten_bytes(batch["stretch"])
            positions = concat_ranges(bounds[:-1], np.diff(bounds) - length + 1)
            codes = (
                fixed_width_slices(data, positions, length)
                .dictionary_encode()
                .indices.to_numpy()
            )
            positions = positions[np.diff(np.maximum.accumulate(codes), prepend=-1) > 0]
            run_starts = np.flatnonzero(np.diff(positions, prepend=-2) != 1)
            row = np.searchsorted(bounds, positions[run_starts], side="right") - 1
            start = batch["start"].to_numpy()[row] + (
                positions[run_starts] - bounds[row]
            ).astype(np.int32)
            windows = np.diff(run_starts, append=len(positions)).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "start": start,
                    "windows": windows,
                }
            )

    run_dfs = []
    for width in _RUN_WIDTHS:
        hot_buckets = materialize(
            segments.groupBy("bucket")
            .count()
            .filter(F.col("count") > stretches_per_bucket)
        )
        partitioned = join_skewed(
            segments, hot_buckets, "bucket", "count", "left_anti"
        ).repartition("bucket")
        run_dfs.append(
            partitioned.sortWithinPartitions("bucket", "doc_id", "start").mapInArrow(
                compare_segments, _RUN_SCHEMA
            )
        )
        if hot_buckets.isEmpty():
            break
        segments = _deduplicate_segments(
            _split_segments(
                join_skewed(segments, hot_buckets, "bucket", "count"), length, width
            )
        )
    else:
        run_dfs.append(segments.select("doc_id", "start", F.lit(1)))
    return reduce(DataFrame.union, run_dfs)


def _split_segments(segments: DataFrame, length: int, width: int) -> DataFrame:
    """Split segments where the offset from a window to its minimizer suffix crosses a multiple of `width`.

    Identical windows have the same offset, so they get the same new bucket: the hash of the bytes shared by all
    windows between two split points.
    """
    last_window = F.explode(
        F.expr(
            f"sequence(lead % {width}, length(stretch) - {length} + {width - 1}, {width})"
        )
    )
    first_window = f"greatest(last - {width - 1}, 0)"
    return segments.withColumn("last", last_window).selectExpr(
        f"xxhash64(substring(stretch, last + 1, {length - width + 1})) AS bucket",
        f"substring(stretch, {first_window} + 1, last - {first_window} + {length}) AS stretch",
        "doc_id",
        f"start + {first_window} AS start",
        f"lead - {first_window} AS lead",
    )


def _edges_to_spans(edges: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Convert run edges to merged byte spans to remove.

    First occurrences lie within matched runs, so the edges that occur an odd number of times delimit the duplicates.
    """
    positions, counts = np.unique(edges, return_counts=True)
    starts, ends = positions[counts % 2 == 1].reshape(-1, 2).T
    if not len(starts):
        return []
    ends = ends + length - 1
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
