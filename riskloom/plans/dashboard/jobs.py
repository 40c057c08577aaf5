"""Jobs that build the tables for the executive overview, alert monitor, user profile and governance pages."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.labels import label_id
from riskloom.operators import drivers, features, interventions, overview, profiles
from riskloom.operators.scores import get_latest_live_scores, join_policies
from riskloom.operators.sizing import broadcast_if_small
from riskloom.operators.windows import get_latest_session_start
from riskloom.plans import stages
from riskloom.plans.feature_source import load_or_build_features
from riskloom.session import run_concurrently
from riskloom.sources.outputs import Outputs
from riskloom.sources.tables import Inputs
from riskloom.workspace import checkpoint

log = logging.getLogger(__name__)

OVERVIEW_INPUTS = (
    "score_log",
    "intervention_policies",
    "user_accounts",
    "attribution_log",
)
OVERVIEW_DRIVER_LIMIT = 10
GOVERNANCE_FEATURE_LIMIT = 20

# Run reports shown on the governance page, with the schema of the columns read from each.
_GOVERNANCE_REPORT_SCHEMAS = {
    "model_comparison": (
        "model string, precision_high double, recall_high double, f1_high double, pr_auc_high double, "
        "macro_f1 double, weighted_f1 double, model_rank int, selected boolean"
    ),
    "confusion_matrix": "model string, actual_label string, pred_low bigint, pred_medium bigint, pred_high bigint",
    "global_importance": "importance_rank int, feature string, driver_label string, mean_abs_contribution double",
}


def dashboard_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the overview tables and return the headline KPIs.

    If any required inputs are missing or empty, log them all and leave the published tables unchanged.
    """
    inputs = Inputs(spark, data_dir)
    required_tables = [inputs.optional(name) for name in OVERVIEW_INPUTS]
    score_log, policies, accounts, attributions = required_tables
    assignments = join_policies(get_latest_live_scores(score_log), policies)
    kpis = checkpoint(overview.headline_figures(assignments))

    empty_flags = run_concurrently(spark, *(table.isEmpty for table in required_tables))
    if empty_inputs := [
        name for name, is_empty in zip(OVERVIEW_INPUTS, empty_flags) if is_empty
    ]:
        log.error(
            "The overview was not published. Missing or empty inputs: %s",
            ", ".join(empty_inputs),
        )
        return kpis

    per_channel, importance = run_concurrently(
        spark,
        lambda: checkpoint(
            overview.alerts_per_channel(
                assignments.filter("alert_required = 1").join(accounts, "user_id")
            )
        ),
        lambda: drivers.compute_feature_importance(
            attributions, inputs.optional("driver_phrases")
        ),
    )
    tables = {
        "users_per_level": overview.users_per_level(kpis),
        "users_per_action": overview.users_per_action(assignments).orderBy(
            F.desc("users")
        ),
        "interventions": overview.summary_for_display(
            interventions.action_summary(assignments)
        ),
        "alerts_per_channel": per_channel,
        "channel_options": overview.channel_options(per_channel),
        "top_drivers": importance.filter(f"importance_rank <= {OVERVIEW_DRIVER_LIMIT}"),
    }
    outputs = Outputs(spark, output_dir)
    run_concurrently(
        spark,
        *(
            partial(outputs.report(f"overview/{name}").write, df)
            for name, df in tables.items()
        ),
    )
    return kpis


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored users per risk level, using the overview's labels and number formats."""
    return overview.users_per_level(
        overview.headline_figures(_load_policy_assignments(Inputs(spark, data_dir)))
    )


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored users per recommended action."""
    return overview.users_per_action(_load_policy_assignments(Inputs(spark, data_dir)))


def alerts_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current alerts by the user's preferred channel and risk level."""
    inputs = Inputs(spark, data_dir)
    alerts = get_latest_live_scores(inputs["score_log"]).filter("alert_required = 1")
    return overview.alerts_per_channel(alerts.join(inputs["user_accounts"], "user_id"))


def alert_monitor_page(
    spark: SparkSession,
    data_dir: str,
    levels: Sequence[str] = ("high", "medium"),
    channels: Sequence[str] | None = None,
    min_score: float = 0.0,
    page_size: int = 500,
) -> DataFrame:
    """Return the first page of the filtered alert queue. An empty list disables the corresponding filter."""
    inputs = Inputs(spark, data_dir)
    context = interventions.account_context(
        inputs["user_accounts"], inputs.optional("audit_profiles")
    )
    assignments = interventions.assign_actions(
        get_latest_live_scores(inputs["score_log"]),
        context,
        inputs["intervention_policies"],
    )
    alerts = interventions.filter_alerts(
        assignments.filter("alert_required = 1"), levels, channels, min_score
    )
    order = interventions.queue_order()
    page = checkpoint(
        alerts.orderBy(*order)
        .limit(page_size)
        .withColumn("page_position", F.row_number().over(Window.orderBy(*order)))
    )
    # Compute drivers only for the users on this page.
    attributions = inputs["attribution_log"].join(
        broadcast_if_small(page.select("user_id")), "user_id", "left_semi"
    )
    page_with_drivers = drivers.add_driver_summary(
        page, drivers.get_labelled_drivers(attributions, inputs["driver_phrases"])
    )
    return page_with_drivers.select(
        "page_position",
        "user_id",
        "risk_level_es",
        "risk_score_high",
        "operational_priority_score",
        "channel_preference",
        "main_driver",
        "recommended_action_label",
        "human_review_required",
        "commercial_suppression",
        "alert_reason",
    )


def user_review_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scored users in the profile page's review order: high risk, medium risk, then the rest."""
    return interventions.review_list(
        get_latest_live_scores(Inputs(spark, data_dir)["score_log"])
    )


def user_profile(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Build the profile page's labelled text lines (risk assessment, drivers and behaviour) for one or all users."""
    inputs = Inputs(spark, data_dir)
    tables = [
        inputs["user_accounts"],
        inputs.optional("audit_profiles"),
        inputs["attribution_log"],
        _load_policy_assignments(inputs),
    ]
    if user_id is not None:
        tables = [table.filter(F.col("user_id") == user_id) for table in tables]
    accounts, audit, attributions, assignments = tables
    sessions = _load_sessions(inputs, user_id)
    cutoff = get_latest_session_start(inputs["play_sessions"], inputs.session_dates())
    behaviour = features.compute_behaviour_features(
        accounts, sessions, audit, cutoff, inputs.expired_sessions()
    )
    return profiles.build_profile_lines(
        assignments,
        drivers.get_labelled_drivers(attributions, inputs["driver_phrases"]),
        behaviour,
    )


def user_case_file(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Return a user's sessions in time order, with their score and action. Defaults to the first user to review."""
    inputs = Inputs(spark, data_dir)
    assignments = _load_policy_assignments(inputs)
    if user_id is None and (first_user := interventions.first_for_review(assignments)):
        user_id = first_user.user_id
    # Each table has at most one row for the user, so both are safe to broadcast.
    is_user = F.col("user_id") == F.lit(user_id)
    assessment = assignments.filter(is_user).select(
        "user_id",
        "predicted_risk_label",
        "risk_score_high",
        "action_detail",
        "human_review_required",
    )
    account = (
        inputs["user_accounts"].filter(is_user).select("user_id", "channel_preference")
    )
    history = profiles.get_session_history(
        inputs.of_user("play_sessions", user_id), user_id
    )
    return history.join(F.broadcast(assessment), "user_id", "left").join(
        F.broadcast(account), "user_id", "left"
    )


def daily_user_series(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Return daily wagers, deposits, losses and cumulative net loss for one or all users."""
    return profiles.build_daily_series(_load_sessions(Inputs(spark, data_dir), user_id))


def weekly_user_series(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Return weekly session counts, wagers and losses for one or all users."""
    return profiles.build_weekly_series(
        _load_sessions(Inputs(spark, data_dir), user_id)
    )


def behaviour_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return thirteen key metrics per user, as numeric values and formatted display text."""
    return profiles.build_card_rows(
        load_or_build_features(
            Inputs(spark, data_dir), features.compute_behaviour_features
        )
    ).drop("caption")


def model_governance_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Report each model's performance on held-out users and the selected model's twenty most important features.

    If `run_dir`, the output directory of a completed run, is given, only that run's reports are read. Missing reports
    are logged and their values are null; tables that do not depend on them are still published. Without `run_dir`,
    the training and explanation stages are first run on `data_dir`.
    """
    outputs = Outputs(spark, output_dir)
    run_outputs = Outputs(spark, run_dir) if run_dir else outputs
    if not run_dir:
        inputs = Inputs(spark, data_dir)
        inputs.require("driver_phrases")
        stages.prepare_feature_table(inputs, run_outputs)
        stages.run_training_stage(run_outputs)
        stages.run_explanation_stage(inputs, run_outputs)

    if missing := [
        name
        for name in _GOVERNANCE_REPORT_SCHEMAS
        if not run_outputs.report(name).exists()
    ]:
        log.error(
            "The governance page is incomplete. Reports missing in %s: %s",
            run_outputs.folder,
            ", ".join(missing),
        )
    comparison, confusion, importance = (
        _read_report_or_empty(run_outputs, name) for name in _GOVERNANCE_REPORT_SCHEMAS
    )
    top_features = importance.orderBy("importance_rank").limit(GOVERNANCE_FEATURE_LIMIT)
    tables = {
        "model_comparison": comparison.orderBy("model_rank"),
        "confusion_matrix": confusion.filter("model = 'boosted'").orderBy(
            label_id("actual_label")
        ),
        "global_importance": top_features,
    }
    for name, df in tables.items():
        if name not in missing:
            outputs.report(f"governance/{name}").write(df)

    feature_names = F.lit(
        " | ".join(row.feature for row in top_features.collect()) or None
    ).cast("string")
    test_users_expr = "pred_low + pred_medium + pred_high AS test_users"
    counts = confusion.selectExpr(
        "model", "actual_label", test_users_expr, *confusion.columns[2:]
    )
    return counts.join(comparison, "model", "full").withColumn(
        "top_features", F.when(F.col("selected"), feature_names)
    )


def _read_report_or_empty(run_outputs: Outputs, name: str) -> DataFrame:
    empty_df = run_outputs.spark.createDataFrame([], _GOVERNANCE_REPORT_SCHEMAS[name])
    report = run_outputs.report(name)
    return report.read().select(empty_df.columns) if report.exists() else empty_df


def _load_sessions(inputs: Inputs, user_id: str | None) -> DataFrame:
    return (
        inputs["play_sessions"]
        if user_id is None
        else inputs.of_user("play_sessions", user_id)
    )


def _load_policy_assignments(inputs: Inputs) -> DataFrame:
    return join_policies(
        get_latest_live_scores(inputs["score_log"]), inputs["intervention_policies"]
    )
