"""Derive risk levels, alert decisions and protection policies from class scores."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.domain import CLASS_SCORE_COLUMNS, LABELS
from riskloom.functions.labels import argmax_label
from riskloom.operators.sizing import broadcast_if_small

# The default model whose logged scores trigger interventions, and the Spark config key that overrides it.
DEFAULT_LIVE_MODEL = "boosted"
LIVE_MODEL_SETTING = "spark.riskloom.liveModel"

POLICY_KEYS = (*LABELS, "anomaly")

PREDICTION_COLUMNS = (
    "user_id",
    "predicted_risk_label",
    *CLASS_SCORE_COLUMNS,
    "risk_level",
    "risk_score",
    "anomaly_score",
    "anomaly_flag",
)


def get_live_score_history(score_log_df: DataFrame) -> DataFrame:
    """Return all runs of the live model with risk levels and alert decisions. Supports streaming DataFrames."""
    return add_alert_decision(
        add_risk_level(score_log_df.filter(_is_live(score_log_df)))
    )


def get_latest_live_scores(score_log_df: DataFrame) -> DataFrame:
    """Return the live model's latest run. Its date is collected first so the filter can be pushed down to the scan."""
    latest_run_date = (
        score_log_df.filter(_is_live(score_log_df))
        .agg(F.max("run_date"))
        .collect()[0][0]
    )
    return get_live_score_history(
        score_log_df.filter(F.col("run_date") == F.lit(latest_run_date))
    )


def get_latest_run_per_model(score_log_df: DataFrame) -> DataFrame:
    """Return the latest run of each model, with risk levels."""
    latest_runs_df = score_log_df.groupBy("model").agg(
        F.max("run_date").alias("run_date")
    )
    return add_risk_level(
        score_log_df.join(
            broadcast_if_small(latest_runs_df), ["model", "run_date"], "left_semi"
        )
    )


def add_risk_level(scores_df: DataFrame) -> DataFrame:
    """Add the top-scoring class as `predicted_risk_label` and `risk_level`, its `risk_score`, and `anomaly_flag`."""
    return scores_df.withColumns(
        {
            "predicted_risk_label": argmax_label(),
            "risk_level": argmax_label(),
            "risk_score": F.greatest(*CLASS_SCORE_COLUMNS),
            "anomaly_flag": F.expr("if(anomaly_score > 0, 1, 0)"),
        }
    )


def add_alert_decision(predictions_df: DataFrame) -> DataFrame:
    """Add `policy_key`, `alert_required` and `alert_reason`. An anomaly changes the policy only for low-risk users."""
    policy_key_sql = "if(predicted_risk_label = 'low' AND anomaly_flag = 1, 'anomaly', predicted_risk_label)"
    return predictions_df.withColumn("policy_key", F.expr(policy_key_sql)).withColumns(
        {
            "alert_required": F.expr("int(policy_key != 'low')"),
            "alert_reason": F.expr(
                "CASE policy_key WHEN 'low' THEN 'none' WHEN 'anomaly' THEN 'anomaly' ELSE policy_key || '_risk' END"
            ),
        }
    )


def join_policies(alert_decisions_df: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Left join the policy columns on `policy_key`. Keys are unique, so at most four rows are broadcast."""
    return alert_decisions_df.join(
        F.broadcast(policies_df.filter(f"policy_key IN {POLICY_KEYS}")),
        "policy_key",
        "left",
    )


def join_audited_outcome(
    scores_df: DataFrame, audit_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `outcome`: 1 for users audited as high, 0 for low or medium. Invalid profiles are treated as unaudited."""
    audited_df = audit_df.filter(f"synthetic_profile IN {LABELS}")
    return scores_df.join(
        audited_df.selectExpr("user_id", "int(synthetic_profile = 'high') AS outcome"),
        "user_id",
        how,
    )


def to_score_log_rows(predictions_df: DataFrame, run_date: date) -> DataFrame:
    """Convert a run's predictions to score log rows, marked `is_live` since the next run may select another model."""
    run_date_col = F.lit(run_date).alias("run_date")
    return predictions_df.select(
        "user_id",
        run_date_col,
        "model",
        *CLASS_SCORE_COLUMNS,
        "anomaly_score",
        F.lit(True).alias("is_live"),
    )


def _is_live(score_log_df: DataFrame) -> Column:
    """Return a predicate for live rows: `is_live` where set, otherwise a match on the configured live model."""
    is_configured_model = F.col("model") == score_log_df.sparkSession.conf.get(
        LIVE_MODEL_SETTING, DEFAULT_LIVE_MODEL
    )
    return (
        F.coalesce("is_live", is_configured_model)
        if "is_live" in score_log_df.columns
        else is_configured_model
    )
