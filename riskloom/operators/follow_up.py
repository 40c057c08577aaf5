"""Alert follow-up metrics: recall on confirmed cases and recurrence after an alert episode closes.

`history` comes from `scores.get_live_score_history`. Reviews and events are reduced to one row per user, or per user
and date, before they are joined to it, so the per-user join fan-out is bounded by the number of dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.alert_history import build_alert_episodes
from riskloom.operators.ordering import compute_exact_percentile
from riskloom.operators.protection import filter_events_by_type
from riskloom.operators.reviews import upheld


def get_confirmed_cases(reviews: DataFrame, events: DataFrame) -> DataFrame:
    """Return each user's first upheld review and first self-exclusion."""
    upheld_reviews = upheld(reviews).selectExpr(
        "user_id", "'upheld_review' AS case_type", "closed_at AS moment"
    )
    self_exclusions = filter_events_by_type(events, "self_exclusion").select(
        "user_id", "event_type", "event_time"
    )
    return (
        upheld_reviews.union(self_exclusions)
        .groupBy("user_id", "case_type")
        .agg(F.min("moment").alias("case_time"))
    )


def match_prior_alerts(cases: DataFrame, history: DataFrame) -> DataFrame:
    """Match each case to the latest score as of its date, with the number of days an alert had been open by then."""
    scores = history.withColumnRenamed("user_id", "scored")
    last_non_alert = "max(if(alert_required = 0, run_date, NULL)) OVER (PARTITION BY user_id, case_type)"
    detection = (
        "CASE WHEN ever_alerted IS NULL THEN 'unscored' WHEN open_since IS NOT NULL THEN 'alerted' "
        "WHEN ever_alerted = 1 THEN 'lapsed' ELSE 'missed' END AS detection"
    )
    return (
        cases.join(
            scores, F.expr("scored = user_id AND run_date <= date(case_time)"), "left"
        )
        .withColumn("last_calm", F.expr(last_non_alert))
        .groupBy(*cases.columns)
        .agg(
            F.expr(
                "max(struct(run_date, predicted_risk_label, risk_score_high)) AS latest"
            ),
            F.expr("max(alert_required) AS ever_alerted"),
            F.expr("min(if(run_date <= last_calm, NULL, run_date)) AS open_since"),
        )
        .selectExpr(
            *cases.columns,
            "latest.*",
            detection,
            "datediff(date(case_time), open_since) AS lead_days"
        )
    )


def compute_recall_by_case_type(matched_cases: DataFrame) -> DataFrame:
    """Compute the share of scored cases with an open alert, and their median lead time, from `match_prior_alerts`."""
    recall = matched_cases.groupBy("case_type").agg(
        F.expr("count(*) AS cases"),
        F.expr("count(run_date) AS scored"),
        F.expr("count(lead_days) AS alerted"),
        F.expr("try_divide(count(lead_days), count(run_date)) AS recall"),
    )
    lead_times = compute_exact_percentile(
        matched_cases, "lead_days", 50, ["case_type"]
    ).withColumnRenamed("percentile", "median_lead_days")
    return recall.join(lead_times, "case_type", "left").orderBy("case_type")


def compute_recurrence_curves(
    history: DataFrame, reviews: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute Kaplan-Meier curves of runs from an episode's close to the next alert, by peak level and intervention."""
    episode_keys = ["user_id", "closed_on", "next_alert_on", "peak_level"]
    next_alert = "lead(opened_on) OVER (PARTITION BY user_id ORDER BY opened_on) AS next_alert_on"
    closed_episodes = (
        build_alert_episodes(history)
        .selectExpr("*", next_alert)
        .filter("closed_on IS NOT NULL")
    )

    review_contacts = reviews.selectExpr(
        "user_id AS contacted", "date(opened_at) AS day", "true AS by_analyst"
    )
    contacts = review_contacts.union(
        filter_events_by_type(events, "care_message").selectExpr(
            "user_id", "date(event_time)", "false"
        )
    )
    intervention = "CASE max(by_analyst) WHEN true THEN 'review' WHEN false THEN 'message' ELSE 'none' END AS intervention"
    during_episode = F.expr(
        "contacted = user_id AND day >= opened_on AND day < closed_on"
    )
    with_intervention = (
        closed_episodes.join(contacts.distinct(), during_episode, "left")
        .groupBy(*episode_keys)
        .agg(F.expr(intervention))
    )

    curve_keys = ["peak_level", "intervention"]
    survival = F.product(F.expr("1 - recurred / followed")).over(
        Window.partitionBy(*curve_keys).orderBy("runs_after")
    )
    return (
        with_intervention.join(
            history.select("user_id", "run_date", "alert_required"), "user_id"
        )
        .filter(
            "run_date > closed_on AND (next_alert_on IS NULL OR run_date <= next_alert_on)"
        )
        .withColumn(
            "runs_after",
            F.expr(
                "row_number() OVER (PARTITION BY user_id, closed_on ORDER BY run_date)"
            ),
        )
        .groupBy(*curve_keys, "runs_after")
        .agg(F.expr("count(*) AS followed"), F.expr("sum(alert_required) AS recurred"))
        .withColumn("cumulative_recurrence", 1 - survival)
    )
