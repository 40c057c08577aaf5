"""User profile views for analysts: activity time series, a card of key metrics, and session history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import display
from riskloom.functions.clock import date_of, week_start
from riskloom.functions.labels import label_es
from riskloom.functions.money import to_cents, from_cents, money_sum
from riskloom.operators.columns import existing_columns
from riskloom.operators.losses import filter_attributable_sessions
from riskloom.operators.ordering import add_row_numbers

# Behaviour card metrics in display order, mapped to their captions and formatters.
CARD_METRICS = {
    "sessions_7d": ("Sessions this week", display.format_integer),
    "sessions_30d": ("Sessions this month", display.format_integer),
    "frequency_increase_ratio": (
        "Times the usual frequency",
        display.format_two_decimals,
    ),
    "stake_increase_ratio": ("Times the usual stake", display.format_two_decimals),
    "deposit_amount_7d": ("Deposited this week", display.format_euros),
    "deposit_count_7d": ("Deposits this week", display.format_integer),
    "net_loss_7d": ("Net loss this week", display.format_euros),
    "net_loss_30d": ("Net loss this month", display.format_euros),
    "night_sessions_ratio_30d": ("Share of night play", display.format_two_decimals),
    "loss_chasing_events_30d": ("Quick returns after a loss", display.format_integer),
    "avg_session_duration_30d": ("Minutes per session", display.format_integer),
    "max_session_duration_30d": (
        "Minutes of the longest session",
        display.format_integer,
    ),
    "cancelled_limit_recently": ("Recently cancelled a limit", display.format_yes_no),
}

# Summary section of the profile page, structured like CARD_METRICS.
SUMMARY_LINES = {
    "predicted_risk_label": ("Risk level", label_es),
    "risk_score_high": ("High-risk score", display.format_three_decimals),
    "anomaly_flag": ("Unusual behaviour", display.format_yes_no),
    "human_review_required": ("Needs human review", display.format_yes_no),
    "action_detail": ("What to do", F.col),
}


def build_daily_series(sessions_df: DataFrame) -> DataFrame:
    """Aggregate sessions per user and active date, and add the cumulative net loss."""
    daily_df = (
        filter_attributable_sessions(sessions_df)
        .groupBy("user_id", date_of("session_start").alias("session_date"))
        .agg(
            money_sum("amount_wagered").alias("amount_wagered"),
            money_sum("deposit_amount").alias("deposit_amount"),
            money_sum("net_loss").alias("net_loss"),
            F.expr("count(*) AS sessions"),
            F.expr("coalesce(sum(night_session), 0) AS night_sessions"),
            F.sum(to_cents("net_loss")).alias("lost"),
        )
    )
    cumulative_loss = from_cents(
        "sum(lost) OVER (PARTITION BY user_id ORDER BY session_date)"
    )
    return daily_df.withColumn("cumulative_net_loss", cumulative_loss).drop("lost")


def build_weekly_series(sessions_df: DataFrame) -> DataFrame:
    """Aggregate sessions per user and active week. Weeks start on Monday."""
    return (
        filter_attributable_sessions(sessions_df)
        .groupBy("user_id", week_start("session_start").alias("week_start"))
        .agg(
            F.expr("count(*) AS sessions"),
            money_sum("amount_wagered").alias("amount_wagered"),
            money_sum("net_loss").alias("net_loss"),
        )
    )


def build_card_rows(features_df: DataFrame) -> DataFrame:
    """Unpivot features to one formatted row per user and card metric, skipping metrics missing from `features_df`."""
    metrics = existing_columns(features_df, CARD_METRICS)
    stack_args = []
    for order, metric in enumerate(metrics, start=1):
        caption, formatter = CARD_METRICS[metric]
        stack_args += [
            F.lit(metric),
            F.lit(order),
            F.expr(f"double({metric})"),
            formatter(metric),
            F.lit(caption),
        ]
    stack_expr = F.stack(F.lit(len(metrics)), *stack_args).alias(
        "metric", "metric_order", "value", "display_value", "caption"
    )
    return features_df.select("user_id", stack_expr)


def build_profile_lines(
    assignments_df: DataFrame, drivers_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Build each user's profile page as numbered lines in the 'summary', 'drivers' and 'behaviour' sections."""
    summary_structs = (
        F.struct(
            F.lit(line_number).alias("line"),
            F.lit(caption).alias("caption"),
            formatter(column).alias("text"),
        )
        for line_number, (column, (caption, formatter)) in enumerate(
            SUMMARY_LINES.items(), start=1
        )
    )
    summary_lines_df = assignments_df.select(
        "user_id",
        F.lit("summary").alias("section"),
        F.inline(F.array(*summary_structs)),
    )
    formatted_contribution = display.format_three_decimals("contribution")
    driver_lines_df = drivers_df.select(
        "user_id",
        F.lit("drivers"),
        "driver_rank",
        "driver_label",
        formatted_contribution,
    )
    card_lines_df = build_card_rows(features_df).select(
        "user_id", F.lit("behaviour"), "metric_order", "caption", "display_value"
    )
    return summary_lines_df.union(driver_lines_df).union(card_lines_df)


def get_session_history(sessions_df: DataFrame, user_id: str | None) -> DataFrame:
    """Return one user's sessions numbered in time order. Numbering is distributed, as a user can have very many."""
    user_sessions_df = sessions_df.filter(F.col("user_id") == F.lit(user_id)).select(
        "user_id",
        "session_id",
        "session_start",
        date_of("session_start").alias("session_date"),
        week_start("session_start").alias("week_start"),
        "channel",
        "product_type",
        "session_duration_min",
        "amount_wagered",
        "net_loss",
        "deposit_amount",
    )
    # Duplicate rows are interchangeable. A unique tie-breaker lets a long run of them span several partitions.
    sort_keys = [F.asc_nulls_last("session_start"), "session_id", "copy"]
    numbered_df = add_row_numbers(
        user_sessions_df.withColumn("copy", F.monotonically_increasing_id()), sort_keys
    )
    return numbered_df.selectExpr(
        "user_id", "position AS session_number", *user_sessions_df.columns[1:]
    )
