"""Streaming state backed by a session history table.

A late-arriving session can change results around its own date, however old that date is. Keeping every session and
window in the state store to handle this would be expensive. Instead, sessions are stored in a narrow, date-partitioned
Parquet table, and each micro-batch reads only the partitions near its own dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.sizing import broadcast_if_small
from riskloom.operators.windows import collect_distinct_dates, filter_by_dates
from riskloom.sources.outputs import ParquetTable
from riskloom.streaming.sinks import append_idempotent


def read_previous_batches(
    history_table: ParquetTable, batch_id: int
) -> DataFrame | None:
    """Return only the rows written by earlier batches, even when this one is replayed, or None for the first batch."""
    return (
        history_table.read().filter(F.col("batch_id") < batch_id).drop("batch_id")
        if batch_id
        else None
    )


def append_to_history(
    history_table: ParquetTable, df: DataFrame, batch_id: int
) -> None:
    append_idempotent(
        history_table, df.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
    )


class SessionBatch:
    """A micro-batch of sessions with a `session_date` column. The constructor appends it to `history_table`."""

    def __init__(self, batch_df: DataFrame, batch_id: int, history_table: ParquetTable):
        self.batch = batch_df
        self.earlier = read_previous_batches(history_table, batch_id)
        append_to_history(history_table, batch_df, batch_id)

    def surroundings(self, days: int) -> DataFrame:
        """Union the batch with previous batches' sessions within `days` calendar days of the same user's new ones."""
        if self.earlier is None:
            return self.batch
        return self.batch.unionByName(self.near(self.earlier, days))

    def near(self, df: DataFrame, days: int) -> DataFrame:
        """Filter `df` to rows whose user has a session in the batch within `days` days of their `session_date`."""
        join_keys_df = self._user_dates(-days, days)
        return filter_by_dates(df, collect_distinct_dates(join_keys_df)).join(
            broadcast_if_small(join_keys_df), join_keys_df.columns, "left_semi"
        )

    def affected(self, windows_df: DataFrame, start_col: str, days: int) -> DataFrame:
        """Return the per-user windows, spanning `days` days from `start_col`, that contain a session of this batch."""
        if self.earlier is None:
            return windows_df
        join_keys_df = self._user_dates(1 - days, 0).withColumnRenamed(
            "session_date", start_col
        )
        return windows_df.join(
            broadcast_if_small(join_keys_df), join_keys_df.columns, "left_semi"
        )

    def _user_dates(self, first_offset: int, last_offset: int) -> DataFrame:
        return (
            self.batch.select("user_id", "session_date")
            .distinct()
            .selectExpr(
                "*", f"explode(sequence({first_offset}, {last_offset})) AS days"
            )
            .selectExpr("user_id", "date_add(session_date, days) AS session_date")
        )
