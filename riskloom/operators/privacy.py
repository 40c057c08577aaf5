"""Pseudonymisation of session data for external export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clock import date_of
from riskloom.operators.losses import filter_attributable_sessions
from riskloom.operators.skew import find_hot_users, salted_join
from riskloom.operators.windows import get_latest_session_start, filter_recent_sessions

EXPORT_COLUMNS = (
    "channel",
    "session_duration_min",
    "amount_wagered",
    "net_loss",
    "deposit_amount",
    "night_session",
    "after_loss_return",
)


def pseudonymise_id(id_col: str, secret: str) -> Column:
    """Hash an ID column with a secret. The hash is deterministic, so exports can be linked over time."""
    return F.sha2(F.concat(F.lit(f"{secret}:"), id_col), 256)


def pseudonymise_sessions(
    sessions_df: DataFrame, accounts_df: DataFrame, secret: str, retention_days: int
) -> DataFrame:
    """Return deduplicated recent sessions with hashed IDs, dates instead of times, and only the account's age band."""
    recent_df = filter_recent_sessions(
        filter_attributable_sessions(sessions_df),
        get_latest_session_start(sessions_df),
        retention_days,
    )
    deduplicated_df = recent_df.select(
        "session_id",
        "user_id",
        date_of("session_start").alias("session_date"),
        *EXPORT_COLUMNS,
    ).distinct()
    return salted_join(
        deduplicated_df,
        accounts_df.select("user_id", "age_band"),
        find_hot_users(recent_df),
        "session_id",
        "left",
    ).select(
        pseudonymise_id("session_id", secret).alias("session_key"),
        pseudonymise_id("user_id", secret).alias("user_key"),
        "session_date",
        "age_band",
        *EXPORT_COLUMNS,
    )
