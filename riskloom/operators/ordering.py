"""Exact ranks, running totals and quantiles over groups of any size.

A window function processes each group in a single task. These operators range-partition the rows instead, then
join an offset table with one row per group and partition that summarises the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.sizing import broadcast_if_small
from riskloom.workspace import checkpoint

_CUMULATIVE_PARTITION_WINDOW = "OVER (PARTITION BY _group ORDER BY _slice)"
_GROUP_WINDOW = "OVER (PARTITION BY _group)"
_CUMULATIVE_ROW_WINDOW = (
    "OVER (PARTITION BY _group, _slice ORDER BY _row ROWS UNBOUNDED PRECEDING)"
)


def _sort_into_partitions(
    rows: DataFrame, order: Sequence[Column | str], groups: Sequence[str]
) -> DataFrame:
    # Range bounds are sampled, so the checkpoint is required for every consumer to see the same partitions.
    return checkpoint(
        rows.orderBy(*groups, *order).selectExpr(
            "*",
            f"struct({', '.join(groups) or 0}) AS _group",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, and `group_size`."""
    sorted_df = _sort_into_partitions(rows, order, groups)
    offsets_df = (
        sorted_df.groupBy("_group", "_slice")
        .agg(F.expr("min(_row) AS first_row"), F.expr("count(*) AS size"))
        .selectExpr(
            "_group",
            "_slice",
            f"sum(size) {_CUMULATIVE_PARTITION_WINDOW} - size + 1 - first_row AS _shift",
            f"sum(size) {_GROUP_WINDOW} AS group_size",
        )
    )
    joined_df = sorted_df.join(broadcast_if_small(offsets_df), ["_group", "_slice"])
    return joined_df.selectExpr(
        *rows.columns, "_row + _shift AS position", "group_size"
    )


def add_running_totals(
    rows: DataFrame,
    count_cols: Sequence[str],
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
    partition_filter: str = "true",
) -> DataFrame:
    """Add the inclusive running total `NAME_so_far` and the group total `NAME_total` for each of `count_cols`.

    The columns must be non-null. Callers that need only certain totals can prune the other partitions with
    `partition_filter`, a SQL predicate on `NAME_before`, `NAME_in_slice` and `NAME_total`.
    """
    sorted_df = _sort_into_partitions(rows, order, groups)
    partition_totals_df = (
        sorted_df.groupBy("_group", "_slice")
        .agg(*(F.expr(f"sum({name}) AS {name}_in_slice") for name in count_cols))
        .selectExpr(
            "*",
            *(
                f"sum({name}_in_slice) {_CUMULATIVE_PARTITION_WINDOW} - {name}_in_slice AS {name}_before"
                for name in count_cols
            ),
            *(
                f"sum({name}_in_slice) {_GROUP_WINDOW} AS {name}_total"
                for name in count_cols
            ),
        )
    )
    return (
        sorted_df.join(
            broadcast_if_small(partition_totals_df.filter(partition_filter)),
            ["_group", "_slice"],
        )
        # One range partition per task. Hash partitioning would give some tasks several and others none.
        .repartitionById(max(sorted_df.rdd.getNumPartitions(), 1), "_slice").selectExpr(
            *rows.columns,
            *(
                f"{name}_before + sum({name}) {_CUMULATIVE_ROW_WINDOW} AS {name}_so_far"
                for name in count_cols
            ),
            *(f"{name}_total" for name in count_cols),
        )
    )


def compute_exact_percentile(
    rows: DataFrame, value_col: str, percent: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with its `percentile`, linearly interpolated between the two nearest values."""
    counts_df = (
        rows.filter(f"{value_col} IS NOT NULL")
        .groupBy(*groups, value_col)
        .agg(F.expr("count(*) AS n"))
    )
    index_hundredths = f"(n_total - 1) * {percent}"
    lower_rank = f"({index_hundredths} DIV 100 + 1)"
    upper_rank = f"(({index_hundredths} + 99) DIV 100 + 1)"
    contains_either_rank = (
        f"n_before < {upper_rank} AND n_before + n_in_slice >= {lower_rank}"
    )
    return (
        add_running_totals(counts_df, ["n"], [value_col], groups, contains_either_rank)
        .groupBy(*groups)
        .agg(
            F.expr(
                f"min({value_col}) FILTER (WHERE n_so_far >= {lower_rank}) AS below"
            ),
            F.expr(
                f"min({value_col}) FILTER (WHERE n_so_far >= {upper_rank}) AS above"
            ),
            F.expr(f"min({index_hundredths} % 100) / 100D AS weight"),
        )
        .selectExpr(*groups, "below + (above - below) * weight AS percentile")
    )
