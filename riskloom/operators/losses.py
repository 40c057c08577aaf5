"""Loss and return-after-loss patterns, derived from session timestamps rather than the reported flags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_of,
    epoch_seconds,
    seconds_between,
)
from riskloom.functions.money import to_cents, from_cents
from riskloom.operators.skew import find_hot_users, accumulate_per_user
from riskloom.operators.windows import get_latest_session_start, filter_recent_sessions

# A session that starts within this many hours after a losing session counts as a return.
RETURN_WINDOW_HOURS = 24


def filter_attributable_sessions(sessions: DataFrame) -> DataFrame:
    """Keep sessions with a non-null `user_id` and `session_start`."""
    return sessions.filter("user_id IS NOT NULL AND session_start IS NOT NULL")


def match_previous_losing_session(
    sessions: DataFrame, hot_users: list[str] | None = None
) -> DataFrame:
    """Match each distinct session to the user's latest losing session that started strictly earlier."""
    events = filter_attributable_sessions(sessions).select(
        "session_id",
        "user_id",
        "session_start",
        F.expr("if(net_loss > 0, session_start, NULL) AS previous_loss_start"),
        F.col("after_loss_return").alias("reported_return"),
    )
    timeline = events.distinct().withColumn("second", epoch_seconds("session_start"))
    hot_users = find_hot_users(sessions) if hot_users is None else hot_users
    hours_since_loss = (
        seconds_between("previous_loss_start", "session_start") / SECONDS_PER_HOUR
    )
    return accumulate_per_user(
        timeline, ["previous_loss_start"], F.max, hot_users, strictly_earlier=True
    ).select(
        "session_id",
        "user_id",
        "session_start",
        "previous_loss_start",
        hours_since_loss.alias("hours_since_loss"),
        F.when(hours_since_loss <= RETURN_WINDOW_HOURS, 1)
        .otherwise(0)
        .alias("is_return"),
        "reported_return",
    )


def find_losing_streaks(sessions: DataFrame) -> DataFrame:
    """Find streaks of two or more losing sessions, each starting within 24 hours of the previous one."""
    losing_sessions = filter_attributable_sessions(sessions).filter("net_loss > 0")
    # Losses on the same date always share a streak, so pre-aggregate to limit the window to one row per user and date.
    daily_losses = (
        losing_sessions.select(
            "session_id", "user_id", "session_start", "net_loss", "deposit_amount"
        )
        .distinct()
        .groupBy("user_id", date_of("session_start"))
        .agg(
            F.min("session_start").alias("first_start"),
            F.max("session_start").alias("last_start"),
            F.count("*").alias("sessions"),
            F.sum(to_cents("net_loss")).alias("lost"),
            F.sum(to_cents("deposit_amount")).alias("deposited"),
        )
    )
    window = Window.partitionBy("user_id").orderBy("first_start")
    return (
        daily_losses.withColumn("previous_start", F.lag("last_start").over(window))
        .withColumn(
            "run",
            F.count_if(
                seconds_between("previous_start", "first_start") > SECONDS_PER_DAY
            ).over(window),
        )
        .groupBy("user_id", "run")
        .agg(
            F.min("first_start").alias("run_start"),
            F.max("last_start").alias("run_end"),
            F.sum("sessions").alias("losing_sessions"),
            from_cents("sum(lost)").alias("net_loss"),
            from_cents("sum(deposited)").alias("deposit_amount"),
        )
        .filter("losing_sessions >= 2")
        .drop("run")
    )


def compute_loss_concentration(
    sessions: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Compute each user's largest recent daily loss and the share of losses from their three worst days."""
    loss_rank_window = Window.partitionBy("user_id").orderBy(F.desc("lost"), "day")
    return (
        filter_recent_sessions(
            filter_attributable_sessions(sessions),
            get_latest_session_start(sessions),
            lookback_days,
        )
        .groupBy("user_id", date_of("session_start").alias("day"))
        .agg(F.sum(to_cents("net_loss")).alias("lost"))
        .filter("lost > 0")
        .withColumn("place", F.row_number().over(loss_rank_window))
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS losing_days"),
            from_cents("sum(lost)").alias("total_day_losses"),
            F.expr("min_by(day, place) AS worst_day"),
            from_cents("max(lost)").alias("worst_day_loss"),
            F.expr("sum(lost) FILTER (WHERE place <= 3) / sum(lost) AS top3_share"),
        )
    )
