"""Compute fourteen behaviour measures per user over any number of overlapping time windows.

Window boundaries split time into disjoint bands. Sessions are aggregated once by user and band, with map-side
combining, and each window then rolls up a user's few bands. Distinct dates, products and channels are encoded as
bitmasks, which keeps both aggregations fixed-width and within whole-stage codegen. An unrecognised product or
channel value has no assigned bit and is grouped into its own row instead.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.domain import CHANNELS, PRODUCTS
from riskloom.functions.clock import in_last_days, timestamp_sql
from riskloom.functions.literals import typed_literal
from riskloom.functions.money import to_cents


class WindowSpan(NamedTuple):
    """The interval (cutoff - `far` days, cutoff - `near` days]. It has no lower bound if `far` is None."""

    near: int
    far: int | None

    def covers_band(self) -> str:
        """Return a SQL predicate for whether the span includes a band, identified by its near boundary."""
        return f"band >= {self.near}" + (
            "" if self.far is None else f" AND band < {self.far}"
        )


WINDOWS = {
    "7d": WindowSpan(0, 7),
    "14d": WindowSpan(0, 14),
    "30d": WindowSpan(0, 30),
    "hist_90d_before_7d": WindowSpan(7, 97),
    "hist_before_7d": WindowSpan(7, None),
}

MEASURES = (
    "sessions",
    "active_days",
    "total_wagered",
    "net_loss",
    "avg_bet_amount",
    "avg_wagered_per_session",
    "avg_session_duration",
    "max_session_duration",
    "night_sessions_ratio",
    "deposit_amount",
    "deposit_count",
    "loss_chasing_events",
    "product_switch_count",
    "channel_switch_count",
)

# Session aggregates computed per band. Monetary amounts are in cents.
_BAND_AGGREGATES = {
    "plays": "count(*)",
    "wagered": "sum(amount_wagered)",
    "wagers_known": "count(amount_wagered)",
    "lost": "sum(net_loss)",
    "bets": "sum(avg_bet_amount)",
    "bets_known": "count(avg_bet_amount)",
    "minutes": "sum(session_duration_min)",
    "minutes_known": "count(session_duration_min)",
    "longest": "max(session_duration_min)",
    "nights": "sum(night_session)",
    "nights_known": "count(night_session)",
    "deposited": "sum(deposit_amount)",
    "deposits": "sum(deposit_count)",
    "comebacks": "sum(after_loss_return)",
    "last_start": "max(session_start)",
}

# Additive aggregates, which can also be subtracted. Excludes the two maxima.
ADDITIVE_TOTALS = tuple(
    name for name, sql in _BAND_AGGREGATES.items() if not sql.startswith("max")
)

# Measures derived from band totals. Each placeholder expands to that total, restricted to the bands of one window.
_MEASURE_SQL_TEMPLATES = {
    "sessions": "sum({plays})",
    "total_wagered": "sum({wagered}) / 100D",
    "net_loss": "sum({lost}) / 100D",
    "avg_bet_amount": "try_divide(sum({bets}) / 100D, sum({bets_known}))",
    "avg_wagered_per_session": "try_divide(sum({wagered}) / 100D, sum({wagers_known}))",
    "avg_session_duration": "try_divide(sum({minutes}), sum({minutes_known}))",
    "max_session_duration": "max({longest})",
    "night_sessions_ratio": "try_divide(sum({nights}), sum({nights_known}))",
    "deposit_amount": "sum({deposited}) / 100D",
    "deposit_count": "sum({deposits})",
    "loss_chasing_events": "sum({comebacks})",
}

# A switch count is the number of distinct values of a column, minus one.
_SWITCH_MEASURES = {
    "product_switch_count": ("product_type", PRODUCTS),
    "channel_switch_count": ("channel", CHANNELS),
}

# Grouping key for pre-aggregated sessions, excluding the time column.
_USER_PRODUCT_CHANNEL_KEY = ("user_id", "product_type", "channel")

_MASK_BITS = 64


def get_latest_session_start(
    sessions: DataFrame, partition_dates: Sequence[str] = ()
) -> datetime | None:
    """Return the latest session start, the default window cutoff. Reads one partition of a date-partitioned table.

    Passing `partition_dates` skips the search for the latest partition, unless that partition is empty.
    """
    if partition_dates and (
        latest := _max_session_start(
            sessions.filter(f"session_date >= DATE '{max(partition_dates)}'")
        )
    ):
        return latest
    if "session_date" in sessions.columns:
        sessions = filter_by_dates(
            sessions, sessions.agg(F.max("session_date")).collect()[0]
        )
    return _max_session_start(sessions)


def collect_distinct_dates(
    df: DataFrame, column: str = "session_date"
) -> list[date | None]:
    """Collect a column's distinct dates, including null. The result is small, with at most one entry per day."""
    return [day for (day,) in df.select(column).distinct().collect()]


def filter_by_dates(
    df: DataFrame, dates: Sequence[date | None], column: str = "session_date"
) -> DataFrame:
    """Filter to the given dates with a predicate that allows partition pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates if day) or "NULL"
    return df.filter(
        f"{column} IN ({date_literals})"
        + (f" OR {column} IS NULL" if None in tuple(dates) else "")
    )


def preaggregate_sessions(
    sessions: DataFrame, time_column: str = "session_date"
) -> DataFrame:
    """Aggregate sessions by user, product, channel and `time_column`, which is the session date or start time.

    The result can replace raw sessions in all window measures, provided no window boundary splits a group.
    """
    return _add_session_time_columns(
        totals(
            _drop_null_user_or_start(sessions),
            [*_USER_PRODUCT_CHANNEL_KEY, time_column],
        ).drop(time_column)
    )


def preaggregate_sorted_sessions(sessions: DataFrame) -> DataFrame:
    """Pre-aggregate by date like `preaggregate_sessions`, without a shuffle, for sessions sorted by date and user.

    Each Arrow batch is aggregated independently. A group that spans batches yields one partial row per batch, and
    these roll up to the same measures. Sort order therefore affects only the number of output rows.
    """
    keys = [*_USER_PRODUCT_CHANNEL_KEY, "session_date"]
    agg_calls = [sql.rstrip(")").split("(") for sql in _BAND_AGGREGATES.values()]
    agg_specs = [
        ("user_id" if column == "*" else column, function)
        for function, column in agg_calls
    ]

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_totals = (
                pa.table(batch).group_by(keys, use_threads=False).aggregate(agg_specs)
            )
            batch_totals = batch_totals.select(
                [*_USER_PRODUCT_CHANNEL_KEY, *map("_".join, agg_specs)]
            ).rename_columns([*_USER_PRODUCT_CHANNEL_KEY, *_BAND_AGGREGATES])
            yield from batch_totals.to_batches()

    input_df = _convert_to_cents(_drop_null_user_or_start(sessions)).select(
        *dict.fromkeys([*keys, *(column for column, _ in agg_specs)])
    )
    schema = totals(sessions, _USER_PRODUCT_CHANNEL_KEY).schema.toNullable()
    return _add_session_time_columns(input_df.mapInArrow(aggregate_batches, schema))


def filter_recent_sessions(
    sessions: DataFrame, end: datetime | None, days: int
) -> DataFrame:
    """Return the sessions that start in (end - days, end].

    Spark cannot push TIMESTAMP_NTZ predicates down to Parquet. If the table has `session_date`, as a partition or a
    regular column, the range filter is applied to it as well to enable data skipping.
    """
    if end and "session_date" in sessions.columns:
        sessions = sessions.filter(
            F.col("session_date").between(end.date() - timedelta(days), end.date())
        )
    return sessions.filter(in_last_days("session_start", end, days))


def add_window_totals(
    users: DataFrame,
    sessions: DataFrame,
    cutoff: datetime | None,
    windows: Mapping[str, WindowSpan],
) -> DataFrame:
    """Add `last_session_start` and the eleven measures that need no distinct count, named `<measure>_<window>`."""
    return _join_measures(
        users,
        _roll_up_bands(
            _repartition_by_user(aggregate_by_band(sessions, cutoff, windows.values())),
            build_total_measure_exprs(windows),
        ),
    )


def aggregate_by_band(
    sessions: DataFrame,
    cutoff: datetime | None,
    spans: Iterable[WindowSpan],
    *keys: str,
) -> DataFrame:
    """Aggregate sessions by user, band and any additional `keys`."""
    return totals(_assign_bands(sessions, cutoff, spans), ["user_id", "band", *keys])


def add_all_window_measures(
    users: DataFrame,
    sessions: DataFrame,
    cutoff: datetime | None,
    windows: Mapping[str, WindowSpan] = WINDOWS,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Add `last_session_start` and all fourteen measures, named `<measure>_<window>`. Inactive users get zeros.

    `summaries` holds aggregates of expired sessions, which must be older than every window boundary.
    """
    return _join_measures(
        users,
        _compute_all_measures(
            _assign_bands(sessions, cutoff, windows.values()),
            cutoff,
            windows,
            summaries,
        ),
    )


def compute_totals_by_shift(
    users: DataFrame,
    sessions: DataFrame,
    cutoff: datetime | None,
    windows: Mapping[str, WindowSpan],
    shifts: Sequence[int],
) -> DataFrame:
    """Compute window totals for several cutoffs in one scan, with a row per user and `shift` (days before `cutoff`)."""
    spans = [
        WindowSpan(near + shift, far and far + shift)
        for near, far in windows.values()
        for shift in shifts
    ]
    return (
        users.join(aggregate_by_band(sessions, cutoff, spans), "user_id", "left")
        .withColumn("shift", F.explode(typed_literal(list(shifts), "array<int>")))
        .withColumn("band", F.expr("band - shift"))
        .groupBy(*users.columns, "shift")
        .agg(
            *(
                F.expr(f"coalesce({sql}, 0) AS {name}")
                for name, sql in build_total_measure_exprs(windows).items()
            )
        )
    )


def unpivot_windows(
    measures_df: DataFrame, windows: Mapping[str, WindowSpan] = WINDOWS
) -> DataFrame:
    """Unpivot the output of `add_all_window_measures` to one row per user and `window_name`."""
    row_exprs = (
        f"'{name}', " + ", ".join(f"{measure}_{name}" for measure in MEASURES)
        for name in windows
    )
    stack_expr = f"stack({len(windows)}, {', '.join(row_exprs)}) AS (window_name, {', '.join(MEASURES)})"
    return measures_df.selectExpr("user_id", stack_expr)


def compute_measures_as_of(
    users: DataFrame, sessions: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Compute point-in-time trailing measures at `as_of`, plus the count and net loss of late-arriving sessions."""
    # Assign late-arriving sessions to a separate band so that a single aggregation covers both groups.
    windows = {"known": WindowSpan(0, days), "late": WindowSpan(-1, 0)}
    band = F.expr(f"if(received_at > {timestamp_sql(as_of)}, -1, band)")
    banded_df = _assign_bands(sessions, as_of, [windows["known"]]).withColumn(
        "band", band
    )
    return _join_measures(
        users, _compute_all_measures(banded_df, as_of, windows)
    ).selectExpr(
        "user_id",
        *(f"{measure}_known AS {measure}" for measure in MEASURES),
        "sessions_late AS late_sessions",
        "net_loss_late AS late_net_loss",
    )


def get_window_boundaries(spans: Iterable[WindowSpan]) -> list[int]:
    """Return the sorted, distinct boundaries of the spans, in days before the cutoff."""
    return sorted(
        {boundary for span in spans for boundary in span if boundary is not None}
    )


def _max_session_start(sessions: DataFrame) -> datetime | None:
    return sessions.agg(F.max("session_start")).collect()[0][0]


def _drop_null_user_or_start(sessions: DataFrame) -> DataFrame:
    return sessions.filter("user_id IS NOT NULL AND session_start IS NOT NULL")


def _convert_to_cents(sessions: DataFrame) -> DataFrame:
    money_columns = ("amount_wagered", "net_loss", "avg_bet_amount", "deposit_amount")
    return sessions.withColumns({name: to_cents(name) for name in money_columns})


def _add_session_time_columns(totals_df: DataFrame) -> DataFrame:
    return totals_df.selectExpr(
        "*", "last_start AS session_start", "date(last_start) AS session_date"
    )


def _assign_bands(
    sessions: DataFrame, cutoff: datetime | None, spans: Iterable[WindowSpan]
) -> DataFrame:
    """Filter sessions to the overall time range of the spans and add a `band` column."""
    spans, cutoff_sql = list(spans), timestamp_sql(cutoff)
    boundaries_desc = get_window_boundaries(spans)[::-1]
    sessions = sessions.filter(f"user_id IS NOT NULL AND session_start <= {cutoff_sql}")
    if all(span.far is not None for span in spans):
        sessions = filter_recent_sessions(sessions, cutoff, boundaries_desc[0])
    when_clauses = " ".join(
        f"WHEN session_start <= {cutoff_sql} - INTERVAL {days} DAYS THEN {days}"
        for days in boundaries_desc
    )
    return sessions.selectExpr("*", f"CASE {when_clauses} END AS band")


def totals(
    df: DataFrame, keys: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate raw or pre-aggregated sessions by `keys`."""
    if "plays" in df.columns:
        agg_exprs = {
            name: f"{'sum' if name in ADDITIVE_TOTALS else 'max'}({name})"
            for name in _BAND_AGGREGATES
        }
    else:
        agg_exprs, df = _BAND_AGGREGATES, _convert_to_cents(df)
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()), *extra_aggs
    )


def _compute_all_measures(
    banded_df: DataFrame,
    cutoff: datetime | None,
    windows: Mapping[str, WindowSpan],
    summaries: DataFrame | None = None,
) -> DataFrame:
    days_ago = f"datediff(date({timestamp_sql(cutoff)}), date(session_start))"
    keys = {"day_block": f"{days_ago} DIV {_MASK_BITS}"}
    masks = {"day_mask": f"shiftleft(1L, {days_ago} % {_MASK_BITS})"}
    measures = build_total_measure_exprs(windows) | _build_active_days_exprs(windows)
    prev_band_exprs = []
    for measure, (column, known_values) in _SWITCH_MEASURES.items():
        when_clauses = " ".join(
            f"WHEN '{value}' THEN {2**bit}L" for bit, value in enumerate(known_values)
        )
        masks[f"{column}_mask"] = f"CASE {column} {when_clauses} END"
        keys[f"stray_{column}"] = f"if({column} IN {known_values}, NULL, {column})"
        prev_band_exprs.append(
            f"lag(band) OVER (PARTITION BY user_id, stray_{column} ORDER BY band) AS {column}_seen_in"
        )
        measures |= {
            f"{measure}_{name}": _build_switch_count_sql(column, span)
            for name, span in windows.items()
        }

    def aggregate_with_masks(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        keyed_df = df.withColumns({name: F.expr(sql) for name, sql in keys.items()})
        mask_aggs = [F.expr(f"bit_or({sql}) AS {name}") for name, sql in masks.items()]
        return totals(keyed_df, ["user_id", "band", *keys], [*mask_aggs, *extra_aggs])

    bands = aggregate_with_masks(banded_df)
    if summaries is not None:
        expired_df = _explode_summaries(summaries).withColumn(
            "band", F.lit(get_window_boundaries(windows.values())[-1])
        )
        bands = bands.unionByName(
            aggregate_with_masks(
                expired_df, F.expr("sum(active_days) AS counted_days")
            ),
            allowMissingColumns=True,
        )
        for name, span in windows.items():
            measures[
                f"active_days_{name}"
            ] += f" + coalesce(sum({_build_span_filter_sql(span, 'counted_days')}), 0)"
    # Unrecognised values add extra rows to a band, so clear the day bits of preceding rows to avoid double counting.
    preceding_rows = "PARTITION BY user_id, band, day_block ORDER BY day_mask ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    deduped_day_mask = (
        f"day_mask & ~coalesce(bit_or(day_mask) OVER ({preceding_rows}), 0) AS day_mask"
    )
    return _roll_up_bands(
        _repartition_by_user(bands).selectExpr(
            "* EXCEPT (day_mask)", deduped_day_mask, *prev_band_exprs
        ),
        measures,
    )


def _explode_summaries(summaries: DataFrame) -> DataFrame:
    """Explode summaries into pre-aggregated rows with a null start time. Only a user's first row holds their totals."""
    total_exprs = (
        f"if(place = 0, {name}, NULL) AS {name}"
        for name in (*_BAND_AGGREGATES, "active_days")
    )
    dimension_exprs = (
        "get(products, place) AS product_type",
        "get(channels, place) AS channel",
    )
    exploded_df = summaries.selectExpr(
        "*",
        "explode(sequence(0, greatest(size(products), size(channels), 1) - 1)) AS place",
    )
    return exploded_df.selectExpr(
        "user_id",
        *dimension_exprs,
        f"{timestamp_sql(None)} AS session_start",
        *total_exprs,
    )


def _repartition_by_user(bands: DataFrame) -> DataFrame:
    """Shuffle before the roll-up, since a user's few band rows are narrower than partial aggregates of all measures."""
    return bands.repartition("user_id")


def _roll_up_bands(bands: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    columns = (F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    return bands.groupBy("user_id").agg(
        *columns, F.expr("max(last_start) AS last_session_start")
    )


def _join_measures(users: DataFrame, measures_df: DataFrame) -> DataFrame:
    """Left join measures to users, filling null measures with 0."""
    measure_columns = [
        name
        for name in measures_df.columns
        if name not in ("user_id", "last_session_start")
    ]
    return (
        users.drop("last_session_start")
        .join(measures_df, "user_id", "left")
        .fillna(0, measure_columns)
    )


def _build_span_filter_sql(
    span: WindowSpan, value: str, condition: str = "true"
) -> str:
    # A FILTER clause would put every aggregate's predicate into one generated method, too large for the JIT compiler.
    return f"if({span.covers_band()} AND {condition}, {value}, NULL)"


def build_total_measure_exprs(windows: Mapping[str, WindowSpan]) -> dict[str, str]:
    return {
        f"{measure}_{name}": sql.format_map(
            {total: _build_span_filter_sql(span, total) for total in _BAND_AGGREGATES}
        )
        for name, span in windows.items()
        for measure, sql in _MEASURE_SQL_TEMPLATES.items()
    }


def _build_active_days_exprs(windows: Mapping[str, WindowSpan]) -> dict[str, str]:
    """Build SQL that counts day-mask bits. Masks split by a boundary are merged first so each date counts once."""
    measures = {}
    for name, span in windows.items():
        inner_boundaries = [
            days
            for days in get_window_boundaries(windows.values())
            if days > span.near and (not span.far or days < span.far)
        ]
        split_blocks = sorted({days // _MASK_BITS for days in inner_boundaries})
        is_unsplit = (
            " AND ".join(f"day_block != {block}" for block in split_blocks) or "true"
        )
        counts = [
            f"sum({_build_span_filter_sql(span, 'bit_count(day_mask)', is_unsplit)})"
        ] + [
            f"bit_count(bit_or({_build_span_filter_sql(span, 'day_mask', f'day_block = {block}')}))"
            for block in split_blocks
        ]
        measures[f"active_days_{name}"] = " + ".join(
            f"coalesce({count}, 0)" for count in counts
        )
    return measures


def _build_switch_count_sql(column: str, span: WindowSpan) -> str:
    """Build switch-count SQL. Known values are counted by bitmask, others once in their latest band within the span."""
    known_count = f"coalesce(bit_count(bit_or({_build_span_filter_sql(span, f'{column}_mask')})), 0)"
    is_first = f"({column}_seen_in IS NULL OR {column}_seen_in < {span.near})"
    return f"greatest({known_count} + count({_build_span_filter_sql(span, f'stray_{column}', is_first)}) - 1, 0)"
