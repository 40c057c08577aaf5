"""Protection tool state and care message effects, derived from the account event log."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clock import (
    SECONDS_PER_DAY,
    epoch_seconds,
    in_last_days,
    seconds_between,
    timestamp_sql,
)
from riskloom.functions.money import to_cents, from_cents
from riskloom.operators.features import add_cancelled_limit_flag
from riskloom.operators.losses import filter_attributable_sessions
from riskloom.operators.sizing import try_broadcast
from riskloom.operators.skew import find_hot_users, accumulate_per_user
from riskloom.operators.windows import get_latest_session_start

LIMIT_EVENTS = ("limit_set", "limit_cancelled")
BREAK_EVENTS = ("cooling_off", "self_exclusion")


def filter_events_by_type(events_df: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types with a non-null `user_id` and `event_time`."""
    return events_df.filter("user_id IS NOT NULL AND event_time IS NOT NULL").filter(
        F.col("event_type").isin(*event_types)
    )


def compute_protection_state(
    events_df: DataFrame,
    accounts_df: DataFrame,
    audit_df: DataFrame | None,
    as_of: datetime | None,
) -> DataFrame:
    """Derive each account's limits and breaks at `as_of` from the event log, and flag mismatches with stored flags."""
    tool_events_df = filter_events_by_type(
        events_df, *LIMIT_EVENTS, *BREAK_EVENTS
    ).filter(f"event_time <= {timestamp_sql(as_of)}")
    latest_limit_event = f"max(struct(event_time, event_id, event_type)) FILTER (WHERE event_type IN {LIMIT_EVENTS})"
    is_break_active = f"duration_days IS NULL OR bigint(duration_days) * {SECONDS_PER_DAY} > seconds_ago"
    flag_exprs = {
        "limit_active": f"({latest_limit_event}).event_type = 'limit_set'",
        "cancelled_30d": "any(event_type = 'limit_cancelled' AND recent)",
        "cooling_off_ever": "any(event_type = 'cooling_off')",
        "on_break": f"any(event_type IN {BREAK_EVENTS} AND ({is_break_active}))",
    }
    derived_flags_df = (
        tool_events_df.withColumn("recent", in_last_days("event_time", as_of, 30))
        .withColumn("seconds_ago", seconds_between("event_time", timestamp_sql(as_of)))
        .groupBy("user_id")
        .agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in flag_exprs.items()),
            F.expr("max(event_time) AS last_tool_use"),
        )
    )
    stored_flags_df = add_cancelled_limit_flag(
        accounts_df.select("user_id", "limit_configured"), audit_df
    )
    return stored_flags_df.join(derived_flags_df, "user_id", "left").selectExpr(
        "user_id",
        *(f"if({name}, 1, 0) AS {name}" for name in flag_exprs),
        "last_tool_use",
        "int(if(limit_active, 1, 0) != coalesce(limit_configured, 0)) AS limit_mismatch",
        "int(if(cancelled_30d, 1, 0) != cancelled_limit_recently) AS cancellation_mismatch",
    )


def compute_message_effects(
    events_df: DataFrame, sessions_df: DataFrame, window_days: int = 14
) -> DataFrame:
    """Measure play in the `window_days` before and after each care message, and protection tool use after it.

    Avoids a range join between messages and sessions. The user's running totals are read at the start, midpoint
    and end of each message's window, and the differences between these snapshots give the before and after totals.
    """
    messages_df = filter_events_by_type(events_df, "care_message").select(
        "event_id", "user_id", "event_time"
    )
    valid_sessions_df = filter_attributable_sessions(sessions_df)
    recipients_df = try_broadcast(messages_df.select("user_id"))
    if recipients_df is not None:
        valid_sessions_df = valid_sessions_df.join(
            recipients_df, "user_id", "left_semi"
        )

    snapshot_times_df = (
        messages_df.distinct()
        .selectExpr("*", "explode(array(-1, 0, 1)) AS reading")
        .withColumn(
            "second",
            epoch_seconds("event_time")
            + F.col("reading") * (window_days * SECONDS_PER_DAY),
        )
    )
    activity_df = _aggregate_activity_per_second(valid_sessions_df, events_df)
    hot_users = find_hot_users(
        valid_sessions_df.select("user_id").union(events_df.select("user_id"))
    )
    timeline_df = snapshot_times_df.unionByName(activity_df, allowMissingColumns=True)
    running_totals_df = accumulate_per_user(
        timeline_df, activity_df.columns[2:], F.sum, hot_users
    )

    def build_delta_sql(total_col: str, from_snapshot: int) -> str:
        """Return SQL for the change in a running total from one snapshot to the next."""
        return f"coalesce(sum(CASE reading WHEN {from_snapshot} THEN -{total_col} WHEN {from_snapshot + 1} THEN {total_col} END), 0)"

    delta_before = partial(build_delta_sql, from_snapshot=-1)
    delta_after = partial(build_delta_sql, from_snapshot=0)
    latest_session_start_sql = timestamp_sql(get_latest_session_start(sessions_df))
    return (
        running_totals_df.filter("reading IS NOT NULL")
        .groupBy("event_id", "user_id", "event_time")
        .agg(
            F.expr(delta_before("plays")).alias("sessions_before"),
            F.expr(delta_after("plays")).alias("sessions_after"),
            from_cents(delta_before("lost")).alias("net_loss_before"),
            from_cents(delta_after("lost")).alias("net_loss_after"),
            F.expr(delta_before("comebacks")).alias("loss_returns_before"),
            F.expr(delta_after("comebacks")).alias("loss_returns_after"),
            F.expr(f"int({delta_after('limits')} > 0)").alias("set_limit"),
            F.expr(f"int({delta_after('breaks')} > 0)").alias("took_break"),
        )
        .selectExpr(
            "*",
            f"if(event_time + INTERVAL {window_days} DAYS <= {latest_session_start_sql}, 1, 0) AS complete",
        )
    )


def _aggregate_activity_per_second(
    sessions_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    session_totals_df = sessions_df.groupBy(
        "user_id", epoch_seconds("session_start").alias("second")
    ).agg(
        F.count("*").alias("plays"),
        F.sum(to_cents("net_loss")).alias("lost"),
        F.sum("after_loss_return").alias("comebacks"),
    )
    tool_events_df = filter_events_by_type(events_df, "limit_set", *BREAK_EVENTS)
    tool_counts_df = tool_events_df.groupBy(
        "user_id", epoch_seconds("event_time").alias("second")
    ).agg(
        F.expr("count_if(event_type = 'limit_set') AS limits"),
        F.expr("count_if(event_type != 'limit_set') AS breaks"),
    )
    return session_totals_df.unionByName(tool_counts_df, allowMissingColumns=True)
