"""Size guards for data that is collected to the driver, broadcast or processed by a single task."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.domain import InputError

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 2**20

MIN_TASK_ROWS = 20_000
MAX_TASK_ROWS = 250_000


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising `InputError` if there are more than `limit`.

    Intended for tables whose size depends on a model or configuration rather than on data volume.
    """
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise InputError(f"More than {limit:,} {description}")
    return collected_rows


def localise_if_small(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as a local relation if small enough, so that reusing it triggers no Spark job."""
    arrow_table = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if (
        arrow_table.num_rows > MAX_BROADCAST_ROWS
        or arrow_table.nbytes > MAX_BROADCAST_BYTES
    ):
        return rows
    return rows.sparkSession.createDataFrame(arrow_table, rows.schema)


def try_broadcast(rows: DataFrame) -> DataFrame | None:
    """Return `rows` materialised with a broadcast hint, or None if it is too large to broadcast."""
    local_df = localise_if_small(rows)
    return None if local_df is rows else F.broadcast(local_df)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark `rows` for a broadcast join if small enough; otherwise return it unchanged for a shuffle join."""
    broadcast_df = try_broadcast(rows)
    return rows if broadcast_df is None else broadcast_df


def estimate_task_count(rows: DataFrame) -> int:
    """Return a task count that bounds the rows per task, with one task per core when there are enough rows.

    Spark sizes tasks by input bytes, which underestimates the work of a stage that multiplies its rows.
    """
    row_count = rows.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / MAX_TASK_ROWS),
        min(num_cores, math.ceil(row_count / MIN_TASK_ROWS)),
        1,
    )
