"""Interpretable rule-based scoring: a weighted sum of risk indicators, thresholded into a label."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.domain import LABELS
from riskloom.functions.literals import typed_literal

# A single session of at least this length triggers the long-session indicator.
LONG_SESSION_MINUTES = 120

# Behavioural risk indicators, mapped to their weight and SQL condition.
RISK_INDICATORS = {
    "flag_high_loss_growth": (2.0, "loss_increase_ratio >= 1.75 AND net_loss_7d >= 50"),
    "flag_high_frequency_growth": (
        1.5,
        "frequency_increase_ratio >= 1.75 AND sessions_7d >= 3",
    ),
    "flag_high_deposit_growth": (
        1.5,
        "deposit_increase_ratio >= 1.75 AND deposit_amount_7d >= 50",
    ),
    "flag_loss_chasing_events": (2.0, "loss_chasing_events_30d >= 2"),
    "flag_high_night_activity": (
        1.0,
        "night_sessions_ratio_30d >= 0.30 AND sessions_30d >= 3",
    ),
    "flag_long_sessions": (
        1.5,
        f"avg_session_duration_30d >= 60 OR max_session_duration_30d >= {LONG_SESSION_MINUTES}",
    ),
}
CANCELLED_LIMIT_WEIGHT = 2.5

# Minimum scores (inclusive) for the medium and high labels.
MEDIUM_THRESHOLD = 1.5
HIGH_THRESHOLD = 6.0


def _build_label_sql(medium_threshold: float | str, high_threshold: float | str) -> str:
    return (
        f"CASE WHEN risk_score_rule < {medium_threshold} THEN 'low' "
        f"WHEN risk_score_rule < {high_threshold} THEN 'medium' ELSE 'high' END"
    )


def apply_rule(features_df: DataFrame) -> DataFrame:
    """Add the six indicator flags, `risk_score_rule` and `risk_label`."""
    weights = {flag: weight for flag, (weight, _) in RISK_INDICATORS.items()}
    weights["cancelled_limit_recently"] = CANCELLED_LIMIT_WEIGHT
    score_sql = " + ".join(f"{weight}D * {flag}" for flag, weight in weights.items())
    return (
        features_df.selectExpr(
            "*",
            *(
                f"int({condition}) AS {flag}"
                for flag, (_, condition) in RISK_INDICATORS.items()
            ),
        )
        .selectExpr("*", f"{score_sql} AS risk_score_rule")
        .selectExpr(
            "*", f"{_build_label_sql(MEDIUM_THRESHOLD, HIGH_THRESHOLD)} AS risk_label"
        )
    )


def sweep_thresholds(
    labelled_df: DataFrame,
    audit_df: DataFrame,
    medium_thresholds: Sequence[float],
    high_thresholds: Sequence[float],
) -> DataFrame:
    """Compute label counts and agreement with the audited profiles for every pair of thresholds."""
    # Scores are multiples of 0.5, so pre-aggregating leaves a few dozen rows to evaluate against each pair.
    audited_df = audit_df.filter(f"synthetic_profile IN {LABELS}").select(
        "user_id", "synthetic_profile"
    )
    counts_df = (
        labelled_df.join(audited_df, "user_id", "left")
        .groupBy("risk_score_rule", "synthetic_profile")
        .count()
    )
    placeholder_df = counts_df.sparkSession.range(1).selectExpr(
        "0D AS risk_score_rule", "0 AS count"
    )
    threshold_pairs = [
        {"medium_from": medium, "high_from": high}
        for medium, high in product(medium_thresholds, high_thresholds)
    ]
    count_conditions = {
        **{f"{label}_users": f"label = '{label}'" for label in LABELS},
        "changed_users": f"label != {_build_label_sql(MEDIUM_THRESHOLD, HIGH_THRESHOLD)}",
        "audited_users": "synthetic_profile IS NOT NULL",
        "agreeing_users": "label = synthetic_profile",
    }
    return (
        # The zero-count placeholder row keeps every pair in the result when there are no users.
        counts_df.unionByName(placeholder_df, allowMissingColumns=True)
        .select(
            "*",
            F.inline(
                typed_literal(
                    threshold_pairs,
                    "array<struct<medium_from:double,high_from:double>>",
                )
            ),
        )
        .selectExpr("*", f"{_build_label_sql('medium_from', 'high_from')} AS label")
        .groupBy("medium_from", "high_from")
        .agg(
            *(
                F.expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
