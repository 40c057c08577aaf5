"""Exactly-once sinks and helpers for running streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom.operators.sizing import broadcast_if_small
from riskloom.sources import files
from riskloom.sources.outputs import ParquetTable
from riskloom.workspace import allocate_folder

# Late data is never dropped, so state grows with the number of keys. RocksDB keeps it off-heap, and changelog
# checkpointing avoids a full snapshot per batch. A provider set on the Spark session takes precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def is_batch_committed(table: ParquetTable, batch_id: int) -> bool:
    """Return whether this batch is already committed to `table`. Spark can replay the last batch after a restart."""
    return table.notes().get("batch_id", -1) >= batch_id


def append_idempotent(table: ParquetTable, rows: DataFrame, batch_id: int) -> None:
    if not is_batch_committed(table, batch_id):
        table.append(rows, batch_id=batch_id)


def merge_idempotent(
    table: ParquetTable,
    rows: DataFrame,
    key_columns: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Apply `merge_fn` to the union of `rows` and the existing rows with matching keys, then upsert the result."""
    if is_batch_committed(table, batch_id):
        return
    if table.exists():
        batch_keys_df = broadcast_if_small(rows.select(*key_columns).distinct())
        rows = rows.unionByName(
            table.read().join(batch_keys_df, list(key_columns), "left_semi")
        )
    table.upsert(merge_fn(rows), key_columns, batch_id=batch_id)


@contextmanager
def cache_batch(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while it is written to multiple tables. Lost cache partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def build_foreach_batch_writer(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    table: ParquetTable,
) -> DataStreamWriter:
    """Build a writer that passes each batch of new or updated rows to `batch_fn` and checkpoints under `table.path`."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(batch_fn)
    return writer.option("checkpointLocation", f"{table.path}/_progress")


def build_upsert_writer(
    stream_df: DataFrame, table: ParquetTable, key_columns: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregate into `table`. A replayed batch upserts the same rows."""
    return build_foreach_batch_writer(
        stream_df,
        lambda rows, batch_id: table.upsert(rows, key_columns, batch_id=batch_id),
        table,
    )


def build_append_writer(stream_df: DataFrame, table: ParquetTable) -> DataStreamWriter:
    """Build a writer that appends each row of a stateless stream to `table` exactly once."""
    return build_foreach_batch_writer(
        stream_df, partial(append_idempotent, table), table
    )


class StreamStagingArea:
    """A staging folder that passes micro-batches from one stream to another, atomically and exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def send(self, rows: DataFrame, batch_id: int) -> bool:
        """Stage `rows` unless this batch was already staged before a restart. Return whether they were written."""
        target_path = f"{self.folder}/batch-{batch_id:010d}"
        if is_new := not files.exists(self.spark, target_path):
            temp_path = allocate_folder(self.spark, "draft", self.folder)
            rows.write.parquet(temp_path)
            files.rename_no_overwrite(self.spark, temp_path, target_path)
        return is_new

    def stream(self, schema: str, files_per_batch: int | None = None) -> DataFrame:
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return (
            self.spark.readStream.schema(schema)
            .options(**options)
            .parquet(f"{self.folder}/batch-*")
        )


def run_streaming_queries(
    spark: SparkSession, *writers: DataStreamWriter, every: str | None = None
) -> None:
    """Process all available input and stop, or keep running if `every` is a trigger interval such as '1 minute'."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            with _override_state_store_settings(spark):
                queries.append(writer.trigger(**trigger).start())
            stack.callback(queries[-1].stop)
        # Poll with a short timeout so that a failure in any query stops the others.
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]


@contextmanager
def _override_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query copies the config at start, so it can be restored right after."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_SETTINGS[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
