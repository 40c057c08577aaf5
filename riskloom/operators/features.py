"""Per-user behaviour features: window measures, change ratios against the user's baseline, and rule-based labels."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.domain import LABELS, InputError
from riskloom.functions.clock import SECONDS_PER_DAY, seconds_between, timestamp_sql
from riskloom.functions.ratios import change_ratio
from riskloom.operators import windows
from riskloom.operators.columns import existing_columns, require_columns
from riskloom.operators.rule import RISK_INDICATORS, apply_rule
from riskloom.operators.windows import MEASURES, WINDOWS
from riskloom.sources.schemas import SCHEMAS

ACCOUNT_FLAGS = ("limit_configured", "marketing_opt_in", "self_excluded")
RATIO_COLUMNS = (
    "frequency_increase_ratio",
    "stake_increase_ratio",
    "deposit_increase_ratio",
    "loss_increase_ratio",
)
PROTECTION_FLAGS = (
    "self_exclusion_attempt",
    "cooling_off_used",
    "cancelled_limit_recently",
)

FEATURE_COLUMNS = (
    *SCHEMAS["user_accounts"],
    *(f"{measure}_{window}" for window in WINDOWS for measure in MEASURES),
    "days_since_last_session",
    *RATIO_COLUMNS,
    *PROTECTION_FLAGS,
    "risk_score_rule",
    "risk_label",
    *RISK_INDICATORS,
)

# Windows used by the risk rule. Older sessions are never aggregated for it.
RULE_WINDOWS = {name: WINDOWS[name] for name in ("7d", "30d", "hist_90d_before_7d")}

# Sentinel `days_since_last_session` value for users with no sessions.
NEVER_PLAYED_DAYS = 999.0

_SUMMARY_MEAN_COLUMNS = (
    "sessions_7d",
    "sessions_30d",
    "frequency_increase_ratio",
    "total_wagered_30d",
    "net_loss_30d",
    "deposit_amount_7d",
    "night_sessions_ratio_30d",
    "loss_chasing_events_30d",
)


def compute_user_features(
    accounts: DataFrame,
    sessions: DataFrame,
    audit: DataFrame | None = None,
    cutoff: datetime | None = None,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Compute the feature table as of `cutoff`, by default the latest session start. Later sessions are ignored.

    Passing `summaries` of expired sessions gives the same result as if those sessions had been retained.
    """
    cutoff = cutoff or windows.get_latest_session_start(sessions)
    return build_features_from_state(
        build_feature_state(accounts, sessions, audit, cutoff, summaries), cutoff
    )


def build_feature_state(
    accounts: DataFrame,
    sessions: DataFrame,
    audit: DataFrame | None,
    cutoff: datetime | None,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Build features with `last_session_start` instead of recency, so a row stays valid until its windows change."""
    return _add_derived_features(
        windows.add_all_window_measures(
            _prepare_users(accounts, audit), sessions, cutoff, summaries=summaries
        )
    )


def build_features_from_state(state: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Build the feature table from `build_feature_state` rows that are up to date as of `cutoff`."""
    return state.withColumn(
        "days_since_last_session", _days_since_last_session(cutoff)
    ).selectExpr(*FEATURE_COLUMNS)


def find_changed_accounts(
    accounts: DataFrame, audit: DataFrame | None, state: DataFrame
) -> DataFrame:
    """Return the IDs of users who are missing from the stored `state` or whose account or audit values have changed."""
    users = _prepare_users(accounts, audit)
    common_columns = existing_columns(state, users.columns)
    return (
        users.select(common_columns)
        .subtract(state.select(common_columns))
        .select("user_id")
    )


def compute_behaviour_features(
    accounts: DataFrame,
    sessions: DataFrame,
    audit: DataFrame | None = None,
    cutoff: datetime | None = None,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Compute features without recency or distinct counts. This is cheaper, and only the models need the full set."""
    cutoff = cutoff or windows.get_latest_session_start(sessions)
    if summaries is not None:
        return build_feature_state(accounts, sessions, audit, cutoff, summaries)
    window_spans = {name: span for name, span in WINDOWS.items() if name != "14d"}
    return _add_derived_features(
        windows.add_window_totals(
            _prepare_users(accounts, audit), sessions, cutoff, window_spans
        )
    )


def rule_labels(
    accounts: DataFrame,
    sessions: DataFrame,
    audit: DataFrame | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Compute the rule's inputs, flags, score and label for every account, using only the last 97 days."""
    cutoff = cutoff or windows.get_latest_session_start(sessions)
    return add_ratios_and_rule_labels(
        windows.add_window_totals(
            _prepare_users(accounts, audit), sessions, cutoff, RULE_WINDOWS
        )
    )


def add_ratios_and_rule_labels(window_measures: DataFrame) -> DataFrame:
    """Add weekly ratios and rule labels to the `RULE_WINDOWS` measures. Supports streaming DataFrames."""
    return apply_rule(_add_weekly_ratios(window_measures))


def weekly_labels(
    accounts: DataFrame,
    sessions: DataFrame,
    audit: DataFrame | None,
    num_weeks: int,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Backfill each user's rule labels at `num_weeks` weekly cutoffs ending at `cutoff`, in one scan of `sessions`."""
    if num_weeks < 1:
        raise InputError("A backfill needs at least one week")
    cutoff = cutoff or windows.get_latest_session_start(sessions)
    users = _prepare_users(accounts, audit).select(
        "user_id", "cancelled_limit_recently"
    )
    totals = windows.compute_totals_by_shift(
        users, sessions, cutoff, RULE_WINDOWS, range(0, 7 * num_weeks, 7)
    )
    labelled = add_ratios_and_rule_labels(totals).selectExpr(
        "user_id",
        f"{timestamp_sql(cutoff)} - make_dt_interval(shift) AS cutoff",
        "sessions_7d",
        "net_loss_7d",
        "risk_score_rule",
        "risk_label",
    )
    return labelled.filter("cutoff IS NOT NULL")


def compute_recency(
    accounts: DataFrame, sessions: DataFrame, summaries: DataFrame | None = None
) -> DataFrame:
    """Return each user's last session start and its age in days relative to the latest session across all users."""
    cutoff = windows.get_latest_session_start(sessions)
    if summaries is not None:
        sessions = sessions.select("user_id", "session_start").union(
            summaries.select("user_id", "last_start")
        )
    last_sessions = sessions.groupBy("user_id").agg(
        F.max("session_start").alias("last_session_start")
    )
    return accounts.join(last_sessions, "user_id", "left").select(
        "user_id",
        F.expr(timestamp_sql(cutoff)).alias("cutoff"),
        "last_session_start",
        _days_since_last_session(cutoff).alias("days_since_last_session"),
    )


def add_cancelled_limit_flag(users: DataFrame, audit: DataFrame | None) -> DataFrame:
    """Add `cancelled_limit_recently`, defaulting to 0 when unknown. It is the only audit column features may use."""
    if audit is None or "cancelled_limit_recently" not in audit.columns:
        return users.withColumn("cancelled_limit_recently", F.lit(0))
    cancelled = audit.filter("cancelled_limit_recently = 1").select(
        "user_id", "cancelled_limit_recently"
    )
    return users.join(cancelled, "user_id", "left").fillna(
        0, ["cancelled_limit_recently"]
    )


def summarise_by_label(features: DataFrame) -> DataFrame:
    """Compute user counts and feature means per rule label."""
    per_label = features.groupBy("risk_label").agg(
        F.expr("count(*) AS users"),
        *(F.expr(f"avg({name}) AS {name}_mean") for name in _SUMMARY_MEAN_COLUMNS),
        F.expr("avg(cancelled_limit_recently) AS cancelled_limit_recently_rate"),
        F.expr("avg(risk_score_rule) AS risk_score_rule_mean"),
    )
    return per_label.selectExpr("*", "users / sum(users) OVER () AS user_share")


def validate_feature_columns(features: DataFrame) -> None:
    """Raise `InputError` if a feature column is missing or the audited profile has leaked into the table."""
    require_columns(features, FEATURE_COLUMNS, "the feature table")
    if "synthetic_profile" in features.columns:
        raise InputError(
            "The feature table must not hold synthetic_profile: it would leak the audited answer"
        )


def validate_labels(features: DataFrame) -> None:
    """Raise `InputError` unless every row has one of the three risk labels."""
    require_columns(features, ["risk_label"], "training")
    invalid_labels = (
        features.filter(f"risk_label IS NULL OR risk_label NOT IN {LABELS}")
        .select("risk_label")
        .distinct()
    )
    examples = [row.risk_label for row in invalid_labels.limit(10).collect()]
    if examples:
        raise InputError(f"Labels outside {', '.join(LABELS)}: {examples}")


def _prepare_users(accounts: DataFrame, audit: DataFrame | None) -> DataFrame:
    return add_cancelled_limit_flag(accounts.fillna(0, list(ACCOUNT_FLAGS)), audit)


def _add_derived_features(window_measures: DataFrame) -> DataFrame:
    inactive_with_limit = (
        "limit_configured = 1 AND sessions_30d = 0 AND sessions_hist_before_7d > 0"
    )
    derived_columns = {
        "stake_increase_ratio": change_ratio(
            "avg_wagered_per_session_7d", "avg_wagered_per_session_hist_before_7d"
        ),
        "self_exclusion_attempt": F.col("self_excluded"),
        "cooling_off_used": F.expr(
            f"int(self_excluded = 1 OR ({inactive_with_limit}))"
        ),
    }
    return apply_rule(_add_weekly_ratios(window_measures).withColumns(derived_columns))


def _add_weekly_ratios(window_measures: DataFrame) -> DataFrame:
    """Add ratios of the last week to the weekly average of the prior 90 days, even if the user has less history."""
    weeks = "(90D / 7)"
    return window_measures.withColumns(
        {
            "frequency_increase_ratio": change_ratio(
                "sessions_7d", f"sessions_hist_90d_before_7d / {weeks}"
            ),
            "deposit_increase_ratio": change_ratio(
                "deposit_amount_7d", f"deposit_amount_hist_90d_before_7d / {weeks}"
            ),
            "loss_increase_ratio": change_ratio(
                "greatest(net_loss_7d, 0)",
                f"greatest(net_loss_hist_90d_before_7d, 0) / {weeks}",
            ),
        }
    )


def _days_since_last_session(cutoff: datetime | None) -> Column:
    return F.coalesce(
        seconds_between("last_session_start", timestamp_sql(cutoff)) / SECONDS_PER_DAY,
        F.lit(NEVER_PLAYED_DAYS),
    )
