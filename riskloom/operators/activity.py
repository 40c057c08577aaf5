"""Daily and sliding-window activity aggregates. Input sessions must be deduplicated and have a `session_date`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.money import to_cents, from_cents, money_sum

WINDOW_DAYS = 7

DAILY_GROUP_KEYS = ("session_date", "channel", "product_type")
_AMOUNT_COLUMNS = ("amount_wagered", "net_loss", "deposit_amount")

# The risk rule's minimum activity thresholds, which a seven-day window must meet to be monitored.
MIN_SESSIONS_CONDITION = "sessions >= 3"
MIN_AMOUNT_CONDITION = "net_loss >= 50 OR deposit_amount >= 50"


def daily_totals(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions by date, channel and product. A null channel or product becomes 'unknown'."""
    with_counts = sessions.selectExpr(
        "*", "1 AS sessions", "coalesce(night_session, 0) AS night_sessions"
    )
    return merge_daily_totals(
        with_counts.fillna("unknown", ["channel", "product_type"])
    )


def merge_daily_totals(parts: DataFrame) -> DataFrame:
    """Merge partial `daily_totals` results into one row per date, channel and product."""
    return parts.groupBy(*DAILY_GROUP_KEYS).agg(
        F.sum("sessions").alias("sessions"),
        *(money_sum(column).alias(column) for column in _AMOUNT_COLUMNS),
        F.sum("night_sessions").alias("night_sessions"),
    )


def find_active_windows(
    sessions: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return each user's sliding seven-day windows that meet the session threshold.

    `passing` flags the windows that also meet the amount threshold. Each task holds all windows for its users at
    once, so set `num_partitions` for large inputs.
    """
    daily = sessions.groupBy("user_id", "session_date").agg(
        F.count("*").alias("plays"),
        F.sum(to_cents("net_loss")).alias("lost"),
        F.sum(to_cents("deposit_amount")).alias("deposited"),
    )
    # Repartition by user before exploding each date into its seven windows, so the exploded rows are not shuffled.
    by_user = (
        daily.repartition(num_partitions, "user_id")
        if num_partitions
        else daily.repartition("user_id")
    )
    return (
        by_user.selectExpr("*", f"explode(sequence(0, {WINDOW_DAYS - 1})) AS days_in")
        .groupBy("user_id", F.expr("date_sub(session_date, days_in) AS window_start"))
        .agg(
            F.expr("sum(plays) AS sessions"),
            from_cents("sum(lost)").alias("net_loss"),
            from_cents("sum(deposited)").alias("deposit_amount"),
        )
        .filter(MIN_SESSIONS_CONDITION)
        .selectExpr(
            "user_id",
            "window_start",
            f"date_add(window_start, {WINDOW_DAYS - 1}) AS window_end",
            "sessions",
            "net_loss",
            "deposit_amount",
            f"{MIN_AMOUNT_CONDITION} AS passing",
        )
    )
