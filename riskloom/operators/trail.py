"""Audit trail linking each alert's recommendation to the actions taken."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROTECTION_TOOLS = ("limit_set", "cooling_off", "self_exclusion")

# Maps each violation flag to the SQL condition that sets it.
COMPLIANCE_RULES = {
    "review_missing": "human_review_required = 1 AND first_review_at IS NULL",
    "message_missing": "policy_key IN ('medium', 'high') AND first_message_at IS NULL",
    "suppression_broken": "commercial_suppression = 1 AND promotions > 0",
}

_ALERT_KEY = ["user_id", "run_date"]


def build_alert_trail(
    assignment_history: DataFrame, reviews: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per alert with its first review, events while active and `COMPLIANCE_RULES` violation flags."""
    next_run_date = F.expr(
        "lead(run_date) OVER (PARTITION BY user_id ORDER BY run_date)"
    )
    alerts = assignment_history.withColumn("superseded_on", next_run_date).filter(
        "alert_required = 1"
    )
    alert_columns = [*_ALERT_KEY, "superseded_on", "policy_key", "recommended_action"]
    is_active = F.expr(
        "user_id = acting_user AND day >= run_date AND (superseded_on IS NULL OR day < superseded_on)"
    )
    alert_actions = (
        alerts.join(_aggregate_daily_actions(events), is_active, "left")
        .groupBy(*alert_columns, "human_review_required", "commercial_suppression")
        .agg(
            F.expr("min(message_at) AS first_message_at"),
            F.expr("min(tool_use_at) AS first_tool_use_at"),
            F.expr("coalesce(sum(promotions), 0) AS promotions"),
        )
    )
    first_reviews = reviews.groupBy(_ALERT_KEY).agg(
        F.min("opened_at").alias("first_review_at")
    )
    return alert_actions.join(first_reviews, _ALERT_KEY, "left").selectExpr(
        *alert_columns,
        "first_review_at",
        "first_message_at",
        "first_tool_use_at",
        "promotions",
        *(
            f"int({condition}) AS {rule}"
            for rule, condition in COMPLIANCE_RULES.items()
        ),
    )


def summarise_compliance(trail: DataFrame) -> DataFrame:
    """Return the alert count, violations per rule and share of compliant alerts for each run and policy."""
    per_policy = trail.groupBy("run_date", "policy_key").agg(
        F.expr("count(*) AS alerts"),
        *(F.sum(rule).alias(rule) for rule in COMPLIANCE_RULES),
        F.expr(f"avg(int({' + '.join(COMPLIANCE_RULES)} = 0)) AS share_in_order"),
    )
    return per_policy.orderBy("run_date", "policy_key")


def _aggregate_daily_actions(events: DataFrame) -> DataFrame:
    """Deduplicate events and aggregate by user and date before the join, since alerts start and end at midnight."""
    type_filter = f"event_type IN {(*PROTECTION_TOOLS, 'care_message', 'promo_sent')}"
    deduped_df = (
        events.filter(type_filter)
        .select("event_id", "user_id", "event_time", "event_type")
        .dropna()
        .distinct()
    )
    return deduped_df.groupBy(
        F.expr("user_id AS acting_user"), F.expr("date(event_time) AS day")
    ).agg(
        F.expr("min(if(event_type = 'care_message', event_time, NULL)) AS message_at"),
        F.expr(
            f"min(if(event_type IN {PROTECTION_TOOLS}, event_time, NULL)) AS tool_use_at"
        ),
        F.expr("count_if(event_type = 'promo_sent') AS promotions"),
    )
