"""Human review metrics: alert outcomes, backlog and analyst workload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clock import SECONDS_PER_HOUR, seconds_between, week_start
from riskloom.operators.ordering import compute_exact_percentile

VERDICTS = ("confirmed", "escalated", "dismissed")

_NORMALISED_OUTCOME_SQL = "trim(lower(outcome))"


def latest_verdict() -> Column:
    """Return an aggregate expression for the most recently closed review's valid outcome, or null if there is none."""
    has_verdict = f"closed_at IS NOT NULL AND {_NORMALISED_OUTCOME_SQL} IN {VERDICTS}"
    return F.expr(
        f"(max(struct(closed_at, review_id, {_NORMALISED_OUTCOME_SQL} AS verdict)) FILTER (WHERE {has_verdict})).verdict"
    )


def upheld(reviews_df: DataFrame) -> DataFrame:
    """Return reviews that confirmed or escalated their alert, excluding any closed before they were opened."""
    return reviews_df.filter(
        f"user_id IS NOT NULL AND closed_at >= opened_at AND {_NORMALISED_OUTCOME_SQL} IN ('confirmed', 'escalated')"
    )


def get_upheld_flag_per_user(reviews_df: DataFrame) -> DataFrame:
    """Return `upheld` for each user with a verdict: 1 if the latest one upheld the alert, 0 if it dismissed it."""
    verdicts_df = (
        reviews_df.groupBy("user_id")
        .agg(latest_verdict().alias("verdict"))
        .filter("verdict IS NOT NULL")
    )
    return verdicts_df.selectExpr("user_id", "int(verdict != 'dismissed') AS upheld")


def summarise_alert_outcomes(
    score_history_df: DataFrame, reviews_df: DataFrame
) -> DataFrame:
    """Compute review coverage, verdict counts and the share of alerts upheld per run and policy."""
    reviewed_df = reviews_df.groupBy("user_id", "run_date").agg(
        latest_verdict().alias("verdict"), F.lit(True).alias("seen")
    )
    return (
        score_history_df.filter("alert_required = 1")
        .join(reviewed_df, ["user_id", "run_date"], "left")
        .groupBy("run_date", "policy_key")
        .agg(
            F.expr("count(*) AS alerts"),
            F.expr("count(seen) AS reviewed"),
            F.expr("count(seen) / count(*) AS coverage"),
            *(
                F.expr(f"count_if(verdict = '{verdict}') AS {verdict}")
                for verdict in VERDICTS
            ),
            F.expr("avg(int(verdict != 'dismissed')) AS review_precision"),
        )
    )


def compute_daily_backlog(reviews_df: DataFrame) -> DataFrame:
    """Count reviews opened, closed and still open on each date, including dates with no activity."""
    intervals_df = (
        reviews_df.filter("closed_at IS NULL OR closed_at >= opened_at")
        .selectExpr(
            "review_id", "date(opened_at) AS opened_on", "date(closed_at) AS closed_on"
        )
        .distinct()
    )
    # Reviews that are still open are grouped under a null close date, which sorts after every real date.
    daily_counts_df = (
        intervals_df.selectExpr(
            "opened_on", "stack(2, opened_on, true, closed_on, false) AS (day, opens)"
        )
        .groupBy("day")
        .agg(
            F.expr("count_if(opens) AS opened"),
            F.expr("count_if(NOT opens) AS closed"),
            F.expr("min(opened_on) FILTER (WHERE NOT opens) AS oldest_closing"),
        )
    )
    # There is only one row per date from here on, so unpartitioned windows are safe.
    order_by_day = "ORDER BY day NULLS LAST"
    backlog_df = daily_counts_df.selectExpr(
        "*",
        f"sum(opened - closed) OVER ({order_by_day}) AS backlog",
        f"min(oldest_closing) OVER ({order_by_day} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS oldest_open",
        f"coalesce(date_sub(lead(day) OVER ({order_by_day}), 1), day) AS quiet_until",
    )
    return backlog_df.selectExpr(
        "*", "explode(sequence(unix_date(day), unix_date(quiet_until))) AS number"
    ).selectExpr(
        "date_from_unix_date(number) AS review_date",
        "if(number = unix_date(day), opened, 0) AS opened",
        "if(number = unix_date(day), closed, 0) AS closed",
        "backlog",
        "if(backlog > 0, number - unix_date(oldest_open), NULL) AS oldest_open_days",
    )


def compute_weekly_workload(reviews_df: DataFrame) -> DataFrame:
    """Compute review counts, turnaround time and escalation rate per analyst and week opened."""
    group_cols = ["analyst_id", "week_start"]
    duration_seconds = seconds_between("opened_at", "closed_at")
    assigned_reviews_df = (
        reviews_df.filter("analyst_id IS NOT NULL")
        .select(
            "review_id",
            "user_id",
            "analyst_id",
            week_start("opened_at").alias("week_start"),
            F.when(duration_seconds >= 0, duration_seconds).alias("seconds"),
            F.expr(f"int({_NORMALISED_OUTCOME_SQL} <=> 'escalated') AS escalated"),
        )
        .distinct()
    )
    workload_df = assigned_reviews_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS reviews"),
        F.expr("count(DISTINCT user_id) AS users"),
        F.expr("count(seconds) AS finished"),
        F.expr(f"avg(seconds) / {SECONDS_PER_HOUR} AS mean_hours"),
        F.expr("avg(escalated) FILTER (WHERE seconds IS NOT NULL) AS escalation_rate"),
    )
    return workload_df.join(
        compute_exact_percentile(assigned_reviews_df, "seconds", 50, group_cols),
        group_cols,
        "left",
    ).selectExpr(
        *workload_df.columns[:-1],
        f"percentile / {SECONDS_PER_HOUR} AS median_hours",
        "escalation_rate",
    )
