"""Drift metrics for behaviour and score distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clock import date_of
from riskloom.functions.ratios import psi_term
from riskloom.operators.alert_history import with_adjacent_runs
from riskloom.operators.ordering import add_running_totals
from riskloom.operators.windows import (
    WindowSpan,
    get_latest_session_start,
    add_window_totals,
)

DRIFT_MEASURES = (
    "sessions",
    "total_wagered",
    "net_loss",
    "deposit_amount",
    "loss_chasing_events",
    "max_session_duration",
)
SCORE_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p96": 0.96, "p99": 0.99}

_PERIODS = ("earlier", "later")


def compute_behaviour_drift(
    accounts: DataFrame,
    sessions: DataFrame,
    measures: Sequence[str] = DRIFT_MEASURES,
    days: int = 30,
) -> DataFrame:
    """Compute the population stability index (PSI) of each measure between the last two periods.

    The bin edges are the deciles of the earlier period.
    """
    periods = {"earlier": WindowSpan(days, 2 * days), "later": WindowSpan(0, days)}
    user_totals = add_window_totals(
        accounts.select("user_id"),
        sessions,
        get_latest_session_start(sessions),
        periods,
    )
    stack_args = ", ".join(
        f"'{name}', double({name}_{period}), '{period}'"
        for name in measures
        for period in periods
    )
    values = user_totals.selectExpr(
        f"stack({2 * len(measures)}, {stack_args}) AS (feature, value, period)"
    )

    # Derive each value's decile from its cumulative count, which avoids a lookup of the bin edges.
    binned = _cumulative_counts_by_period(values, ["feature"]).selectExpr(
        "*",
        "least(10 * (earlier_so_far - earlier) DIV earlier_total, 9) AS bin",
        "least(10 * earlier_so_far DIV earlier_total, 9) AS bin_of_next_value",
    )
    return (
        binned.groupBy("feature", "bin")
        .agg(*_bin_aggregates(), F.expr("any(bin_of_next_value > bin) AS ends_at_edge"))
        .groupBy("feature")
        .agg(F.expr("int(count_if(ends_at_edge) + 1) AS bins"), *_drift_aggregates())
    )


def compute_score_drift(score_log: DataFrame) -> DataFrame:
    """Compute the PSI and exact Kolmogorov-Smirnov distance of `risk_score_high` between consecutive runs."""
    stack_args = "previous_run, run_date, 'later', run_date, next_run, 'earlier'"
    values = with_adjacent_runs(score_log).selectExpr(
        "model",
        "risk_score_high AS value",
        f"stack(2, {stack_args}) AS (previous_run_date, run_date, period)",
    )
    run_pair_keys = ["model", "run_date", "previous_run_date"]
    cdf_diff = "abs(earlier_so_far / earlier_total - later_so_far / later_total)"
    return (
        _cumulative_counts_by_period(values.dropna(subset=run_pair_keys), run_pair_keys)
        .groupBy(*run_pair_keys, F.expr(_score_bin("value")))
        .agg(
            *_bin_aggregates(),
            F.expr("sum(later) AS users"),
            F.expr(f"max({cdf_diff}) AS gap"),
        )
        .groupBy(*run_pair_keys)
        .agg(
            F.expr("sum(users) AS users"),
            *_drift_aggregates(),
            F.expr("max(gap) AS ks_distance"),
        )
        .withColumnsRenamed(
            {"later_mean": "mean_score", "earlier_mean": "previous_mean_score"}
        )
        .select(
            *run_pair_keys,
            "users",
            "mean_score",
            "previous_mean_score",
            "psi",
            "ks_distance",
        )
    )


def score_bins(score_log: DataFrame) -> DataFrame:
    """Build a ten-bin histogram of `risk_score_high` per model and run, including empty bins."""
    score_bin = _score_bin("risk_score_high")
    bin_counts = ", ".join(
        f"count_if({score_bin} = {bin_index})" for bin_index in range(10)
    )
    return (
        score_log.groupBy("model", "run_date")
        .agg(F.expr(f"array({bin_counts}) AS counts"), F.expr("count(*) AS scored"))
        .selectExpr("model", "run_date", "posexplode(counts) AS (bin, users)", "scored")
        .selectExpr("* EXCEPT (scored)", "users / scored AS user_share")
    )


def score_percentiles(
    score_log: DataFrame, percentiles: Mapping[str, float] = SCORE_PERCENTILES
) -> DataFrame:
    """Compute approximate `risk_score_high` percentiles per model and run, with a relative rank error within 0.01%."""
    quantiles = F.percentile_approx(
        "risk_score_high", list(percentiles.values()), 10_000
    )
    return score_log.groupBy("model", "run_date").agg(
        F.count("*").alias("users"),
        F.min("risk_score_high").alias("min_score"),
        *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
        F.max("risk_score_high").alias("max_score"),
    )


def approx_active_users(
    sessions: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users per channel over trailing windows from daily HLL sketches. Typical error is under 1%."""
    daily_sketches = (
        sessions.dropna(subset=["user_id", "session_start", "channel"])
        .groupBy("channel", date_of("session_start").alias("session_date"))
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr("hll_sketch_agg(xxhash64(user_id), 14) AS sketch"),
        )
    )
    trailing_window = "OVER (PARTITION BY channel ORDER BY unix_date(session_date) RANGE {} PRECEDING)"
    estimates = (
        f"hll_sketch_estimate(hll_union_agg(sketch) {trailing_window.format(days - 1)}) AS active_users_{days}d"
        for days in window_days
    )
    return daily_sketches.selectExpr("channel", "session_date", "sessions", *estimates)


def _cumulative_counts_by_period(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count each distinct `value` per `period`, and add running totals in ascending value order."""
    counts = df.groupBy(*group_keys, "value").agg(
        *(F.expr(f"count_if(period = '{p}') AS {p}") for p in _PERIODS)
    )
    return add_running_totals(counts, _PERIODS, ["value"], group_keys)


def _score_bin(score_column: str) -> str:
    return f"least(floor(10 * {score_column}), 9)"


def _bin_aggregates() -> list[Column]:
    """Return aggregates for a bin's share of each period and its contribution to that period's mean."""
    shares = (F.expr(f"sum({p}) / max({p}_total) AS {p}_share") for p in _PERIODS)
    return [
        *shares,
        *(F.expr(f"sum(value * {p}) / max({p}_total) AS {p}_mean") for p in _PERIODS),
    ]


def _drift_aggregates() -> list[Column]:
    """Return aggregates that roll up `_bin_aggregates` into each period's mean and the PSI."""
    means = (F.expr(f"sum({p}_mean) AS {p}_mean") for p in _PERIODS)
    return [*means, F.sum(psi_term("earlier_share", "later_share")).alias("psi")]
