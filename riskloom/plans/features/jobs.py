"""Jobs that build the feature table, its components and its snapshots. Windows end at the latest session start."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import parse_timestamp
from riskloom.operators import features, retention, rule, windows
from riskloom.plans.stages import run_feature_stage
from riskloom.sources.outputs import Outputs
from riskloom.sources.tables import Inputs
from riskloom.workspace import checkpoint


def build_user_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the per-user feature table: account fields, 70 window measures, ratios, flags and rule-based label."""
    return run_feature_stage(Inputs(spark, data_dir), Outputs(spark, output_dir))


def window_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 14 measures per user over three trailing and two historical windows."""
    inputs = Inputs(spark, data_dir)
    users = inputs["user_accounts"].select("user_id")
    sessions = inputs["play_sessions"]
    cutoff = windows.get_latest_session_start(sessions)
    measures = windows.add_all_window_measures(
        users, sessions, cutoff, summaries=inputs.expired_sessions()
    )
    return windows.unpivot_windows(measures)


def window_measures_as_of(
    spark: SparkSession, data_dir: str, moment: str = "2026-03-02 00:00:00"
) -> DataFrame:
    """Compute point-in-time 30-day measures as of `moment` and report late-arriving data, for audits and backtests."""
    inputs = Inputs(spark, data_dir)
    as_of = parse_timestamp(moment)
    window_days = 30
    inputs.require_sessions_back_to(as_of, window_days)
    return windows.compute_measures_as_of(
        inputs["user_accounts"].select("user_id"),
        inputs["play_sessions"],
        as_of,
        window_days,
    )


def user_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days since each user's last session, defaulting to 999 for users with no sessions."""
    inputs = Inputs(spark, data_dir)
    return features.compute_recency(
        inputs["user_accounts"], inputs["play_sessions"], inputs.expired_sessions()
    )


def change_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratios of each user's last week to their historical frequency, stake, deposits and losses."""
    inputs = Inputs(spark, data_dir)
    behaviour_features = features.compute_behaviour_features(
        *inputs.raw()[:2], summaries=inputs.expired_sessions()
    )
    return behaviour_features.select("user_id", *features.RATIO_COLUMNS)


def protection_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user flags for configured limits, self-exclusion, cooling-off and recent limit cancellation."""
    inputs = Inputs(spark, data_dir)
    behaviour_features = features.compute_behaviour_features(
        *inputs.raw(), summaries=inputs.expired_sessions()
    )
    return behaviour_features.select(
        "user_id", "limit_configured", *features.PROTECTION_FLAGS
    )


def rule_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's seven risk indicators, weighted rule score and resulting risk label."""
    labels = features.rule_labels(*Inputs(spark, data_dir).raw())
    return labels.select(
        "user_id",
        *rule.RISK_INDICATORS,
        "cancelled_limit_recently",
        "risk_score_rule",
        "risk_label"
    )


def feature_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report user counts and mean behaviour per rule label, as a sanity check that the labels separate behaviour."""
    summary = checkpoint(
        features.summarise_by_label(
            features.rule_labels(*Inputs(spark, data_dir).raw())
        )
    )
    Outputs(spark, output_dir).report("feature_summary").write(summary, decimals=4)
    return summary


def weekly_label_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weeks: int = 12,
    until: str | None = None,
) -> DataFrame:
    """Backfill rule scores and labels at weekly cutoffs up to `until`. Each cutoff overwrites only its own partition."""
    inputs = Inputs(spark, data_dir)
    cutoff = parse_timestamp(until) or windows.get_latest_session_start(
        inputs["play_sessions"]
    )
    inputs.require_sessions_back_to(cutoff, 7 * (weeks - 1) + retention.SHORTEST_PERIOD)
    labels = features.weekly_labels(*inputs.raw(), weeks, cutoff)
    snapshot_table = Outputs(spark, output_dir).table("weekly_labels", "snapshot")
    snapshot_labels = labels.withColumn(
        "snapshot", F.expr("translate(string(cutoff), ' :', 'T')")
    )
    return snapshot_table.replace_partitions(snapshot_labels).drop("snapshot")


def rule_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    medium_from: Sequence[float] = (1, 1.5, 2, 3),
    high_from: Sequence[float] = (4.5, 6, 7.5),
) -> DataFrame:
    """Evaluate how alternative thresholds affect label counts and agreement with the audited profiles."""
    accounts, sessions, audit_profiles = Inputs(spark, data_dir).raw()
    return rule.sweep_thresholds(
        features.rule_labels(accounts, sessions, audit_profiles),
        audit_profiles,
        medium_from,
        high_from,
    )
