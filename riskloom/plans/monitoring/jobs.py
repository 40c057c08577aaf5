"""Jobs that monitor drift, alert volumes and review team workload."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import alert_history, drift, follow_up, reviews
from riskloom.operators.scores import get_live_score_history, join_policies
from riskloom.sources.outputs import Outputs
from riskloom.sources.tables import Inputs
from riskloom.workspace import checkpoint


def feature_drift(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Compute the population stability index (PSI) of six behaviour measures between the last two periods."""
    accounts, sessions, _ = Inputs(spark, data_dir).raw()
    return drift.compute_behaviour_drift(accounts, sessions, days=days)


def score_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute run-to-run drift in each model's high-risk scores and publish a histogram for each run."""
    score_log = Inputs(spark, data_dir)["score_log"]
    Outputs(spark, output_dir).report("score_histogram").write(
        drift.score_bins(score_log)
    )
    return drift.compute_score_drift(score_log)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users in ten equal-width bins of the high-risk score, per model and run."""
    return drift.score_bins(Inputs(spark, data_dir)["score_log"])


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and four approximate percentiles of the high-risk score, per model and run."""
    return drift.score_percentiles(Inputs(spark, data_dir)["score_log"])


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per channel over the last 1, 7 and 30 days, as the denominator for alert rates."""
    return drift.approx_active_users(Inputs(spark, data_dir)["play_sessions"])


def weekly_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise alerts, new alerts, required reviews and campaign exclusions per live run."""
    inputs = Inputs(spark, data_dir)
    return alert_history.alert_volume(
        join_policies(
            get_live_score_history(inputs["score_log"]), inputs["intervention_policies"]
        )
    )


def risk_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk level transitions between consecutive live runs to measure score stability."""
    return alert_history.level_transitions(
        get_live_score_history(Inputs(spark, data_dir)["score_log"])
    )


def review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviewed and upheld alerts per run."""
    inputs = Inputs(spark, data_dir)
    return reviews.summarise_alert_outcomes(
        get_live_score_history(inputs["score_log"]), inputs["alert_reviews"]
    )


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily review inflow, outflow and backlog, and the age of the oldest open review."""
    return reviews.compute_daily_backlog(Inputs(spark, data_dir)["alert_reviews"])


def analyst_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each analyst's weekly review count, time per review and escalation rate."""
    return reviews.compute_weekly_workload(Inputs(spark, data_dir)["alert_reviews"])


def confirmed_case_recall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether a live alert preceded each user's first upheld review and first self-exclusion, and by how many days.

    Only runs up to the case date are considered, so later runs never change a row. Recall and median lead time per
    case type are published as a report.
    """
    inputs = Inputs(spark, data_dir)
    cases = follow_up.get_confirmed_cases(
        inputs["alert_reviews"], inputs["account_events"]
    )
    case_alerts = checkpoint(
        follow_up.match_prior_alerts(cases, get_live_score_history(inputs["score_log"]))
    )
    Outputs(spark, output_dir).report("confirmed_case_recall").write(
        follow_up.compute_recall_by_case_type(case_alerts)
    )
    return case_alerts


def alert_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to alert recurrence after an episode ends, for users who received a review, a care message or neither.

    Interventions were not randomly assigned, so differences between the curves do not establish a causal effect.
    """
    inputs = Inputs(spark, data_dir)
    return follow_up.compute_recurrence_curves(
        get_live_score_history(inputs["score_log"]),
        inputs["alert_reviews"],
        inputs["account_events"],
    )
