"""Alert history across scoring runs.

The input comes from `scores.get_live_score_history`. It has at most one row per user and run, so the size of a
per-user window partition is bounded by the number of runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.labels import label_id, label_name
from riskloom.operators.interventions import duty_totals
from riskloom.operators.protection import filter_events_by_type
from riskloom.operators.sizing import broadcast_if_small
from riskloom.operators.skew import find_hot_users, salted_join

_USER_RUN_WINDOW = "OVER (PARTITION BY user_id ORDER BY run_date)"


def with_adjacent_runs(scores: DataFrame) -> DataFrame:
    """Add the model's `previous_run` and `next_run` dates, regardless of which users those runs scored."""
    window = "OVER (PARTITION BY model ORDER BY run_date)"
    runs = scores.select("model", "run_date").distinct()
    runs = runs.selectExpr(
        "*",
        f"lag(run_date) {window} AS previous_run",
        f"lead(run_date) {window} AS next_run",
    )
    return scores.join(broadcast_if_small(runs), ["model", "run_date"])


def build_alert_episodes(
    history: DataFrame, open_episodes: DataFrame | None = None
) -> DataFrame:
    """Group each user's consecutive alert rows into episodes, extending any `open_episodes` from earlier runs."""
    partial_episodes = history.selectExpr(
        "user_id",
        "run_date AS opened_on",
        "run_date AS last_alert_on",
        "bigint(alert_required) AS alert_runs",
        "predicted_risk_label AS peak_level",
        "predicted_risk_label AS last_level",
        "risk_score_high AS peak_score_high",
    )
    if open_episodes is not None:
        partial_episodes = partial_episodes.unionByName(open_episodes.drop("closed_on"))
    # All rows of an episode share the date of the next non-alert row, so that date is the grouping key.
    next_non_alert = "min(if(alert_runs = 0, opened_on, NULL)) OVER (PARTITION BY user_id ORDER BY opened_on DESC)"
    episodes = (
        partial_episodes.withColumn("closed_on", F.expr(next_non_alert))
        .filter("alert_runs > 0")
        .withColumns({"peak": label_id("peak_level"), "level": label_id("last_level")})
        .groupBy("user_id", "closed_on")
        .agg(
            F.expr("min(opened_on) AS opened_on"),
            F.expr("max(last_alert_on) AS last_alert_on"),
            F.expr("sum(alert_runs) AS alert_runs"),
            label_name("max(peak)").alias("peak_level"),
            label_name("max_by(level, last_alert_on)").alias("last_level"),
            F.expr("max(peak_score_high) AS peak_score_high"),
        )
    )
    return episodes.select(
        "user_id", "opened_on", "last_alert_on", "closed_on", *episodes.columns[4:]
    )


def alert_volume(assigned_history: DataFrame) -> DataFrame:
    """Count alerts, new alerts since the previous run, and policy obligations for each run."""
    alerted_in_previous_run = (
        f"lag(if(alert_required = 1, run_date, NULL)) {_USER_RUN_WINDOW} = previous_run"
    )
    return (
        with_adjacent_runs(assigned_history)
        .withColumn("continued", F.expr(alerted_in_previous_run))
        .groupBy("run_date")
        .agg(
            F.expr("count(*) AS users"),
            F.expr("sum(alert_required) AS alerts"),
            F.expr("avg(alert_required) AS alert_rate"),
            F.expr(
                "count_if(alert_required = 1 AND continued IS NOT TRUE) AS new_alerts"
            ),
            *duty_totals(),
        )
        .selectExpr(
            "* EXCEPT (audit_records)",
            "commercial_suppressions / users AS suppression_rate",
        )
    )


def level_transitions(history: DataFrame) -> DataFrame:
    """Count risk level transitions between consecutive runs. A user missing from either run is 'unscored' in it."""
    with_adjacent_scores = with_adjacent_runs(history).selectExpr(
        "*",
        f"lag(run_date) {_USER_RUN_WINDOW} = previous_run AS scored_before",
        f"lead(run_date) {_USER_RUN_WINDOW} = next_run AS scored_next",
        f"lag(predicted_risk_label) {_USER_RUN_WINDOW} AS level_before",
        f"abs(risk_score_high - lag(risk_score_high) {_USER_RUN_WINDOW}) AS change",
    )
    incoming = (
        "if(previous_run IS NULL, NULL, run_date), if(scored_before, level_before, 'unscored'), "
        "predicted_risk_label, if(scored_before, change, NULL)"
    )
    to_unscored = "if(scored_next, NULL, next_run), predicted_risk_label, 'unscored', double(NULL)"
    return (
        with_adjacent_scores.selectExpr(
            f"stack(2, {incoming}, {to_unscored}) AS (run_date, from_level, to_level, change)"
        )
        .filter("run_date IS NOT NULL")
        .groupBy("run_date", "from_level", "to_level")
        .agg(
            F.expr("count(*) AS users"),
            F.expr(
                "count(*) / sum(count(*)) OVER (PARTITION BY run_date, from_level) AS from_share"
            ),
            F.expr("avg(change) AS mean_abs_change"),
        )
    )


def current_status(assigned_history: DataFrame) -> DataFrame:
    """Return each user's latest record, alert count and first alert date. Supports streaming DataFrames."""
    status_columns = "run_date, predicted_risk_label, risk_score_high, alert_required, recommended_action, human_review_required"
    return (
        assigned_history.groupBy("user_id")
        .agg(
            F.expr(f"max(struct({status_columns})) AS newest"),
            F.expr("count_if(alert_required = 1) AS alert_runs"),
            F.expr("min(if(alert_required = 1, run_date, NULL)) AS first_alert_on"),
        )
        .select("user_id", "newest.*", "alert_runs", "first_alert_on")
    )


def suppressed_users(assigned_history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return users whose latest score suppresses commercial contact, with the suppression start date.

    Scores and risk levels are omitted so that they are not disclosed.
    """
    last_unsuppressed_run = "max(if(commercial_suppression = 1, NULL, run_date)) OVER (PARTITION BY user_id)"
    return (
        assigned_history.withColumn("last_free", F.expr(last_unsuppressed_run))
        .filter("last_free IS NULL OR run_date > last_free")
        .groupBy("user_id")
        .agg(
            F.expr("min(run_date) AS suppressed_since"),
            F.expr("max(run_date) AS last_scored_on"),
        )
        .join(accounts.select("user_id", "marketing_opt_in"), "user_id", "left")
        .fillna(0, ["marketing_opt_in"])
    )


def find_promotion_violations(
    events: DataFrame, assigned_history: DataFrame
) -> DataFrame:
    """Return promotions sent while the user was suppressed. Each score is effective until the user's next score."""
    promotions = filter_events_by_type(events, "promo_sent").select(
        "event_id", "user_id", "event_time", "campaign"
    )
    score_columns = ("run_date", "predicted_risk_label", "risk_score_high")
    suppressions = (
        assigned_history.withColumn(
            "replaced_on", F.expr(f"lead(run_date) {_USER_RUN_WINDOW}")
        )
        .filter("commercial_suppression = 1")
        .select("user_id", *score_columns, "replaced_on")
    )
    return (
        salted_join(
            promotions.distinct(),
            suppressions,
            find_hot_users(promotions),
            "event_id",
            "inner",
        )
        .filter(
            "run_date <= date(event_time) AND (replaced_on IS NULL OR date(event_time) < replaced_on)"
        )
        .select(*promotions.columns, *score_columns)
    )
