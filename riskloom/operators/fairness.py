"""Fairness metrics that compare alert and error rates across user segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.ratios import share
from riskloom.operators.scores import join_audited_outcome

NEW_USER_DAYS = 365

SEGMENT_DIMENSIONS = {
    "channel_preference": "channel_preference",
    "age_band": "age_band",
    "province": "province",
    "product": "favourite_product",
    "tenure": f"CASE datediff(run_date, registration_date) < {NEW_USER_DAYS} "
    "WHEN true THEN 'new' WHEN false THEN 'established' END",
}


def get_most_played_products(sessions: DataFrame) -> DataFrame:
    """Return each user's most played product, breaking ties alphabetically."""
    counts = (
        sessions.dropna(subset=["user_id", "product_type"])
        .groupBy("user_id", "product_type")
        .count()
    )
    return counts.groupBy("user_id").agg(
        F.expr("min(struct(-count, product_type)).product_type AS favourite_product")
    )


def compute_segment_metrics(
    scores: DataFrame, accounts: DataFrame, sessions: DataFrame, audit: DataFrame
) -> DataFrame:
    """Compute each segment's alert rate, and its high-risk precision and recall against the audited profiles."""
    users = scores.join(accounts, "user_id").join(
        get_most_played_products(sessions), "user_id", "left"
    )
    stack_args = ", ".join(
        f"'{name}', coalesce({expr}, 'unknown')"
        for name, expr in SEGMENT_DIMENSIONS.items()
    )
    true_positives = "count_if(called_high AND outcome = 1)"
    return (
        join_audited_outcome(users, audit, "left")
        .selectExpr(
            f"stack({len(SEGMENT_DIMENSIONS)}, {stack_args}) AS (dimension, segment)",
            "alert_required",
            "predicted_risk_label = 'high' AS called_high",
            "outcome",
        )
        .groupBy("dimension", "segment")
        .agg(
            F.expr("count(*) AS users"),
            F.expr("sum(alert_required) AS alerts"),
            F.expr("avg(alert_required) AS alert_rate"),
            share(
                true_positives, "count_if(called_high AND outcome IS NOT NULL)"
            ).alias("precision_high"),
            share(true_positives, "count_if(outcome = 1)").alias("recall_high"),
        )
    )
