"""Test that the code paths for large or skewed data produce the same results as the default paths."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from riskloom.domain import InputError
from riskloom.operators import losses, ordering, sizing, skew
from riskloom.sources.outputs import ParquetTable
from tests.compare import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)


@pytest.fixture(scope="module")
def values() -> list[tuple]:
    """Return skewed rows with a dominant group, a frequently repeated value, a null group and a single-row group."""
    rng = Random(3)
    rows = [
        (rng.choice(["big"] * 6 + ["small", None]), rng.choice([0.5, rng.random()]))
        for _ in range(600)
    ]
    return [
        (group, value, row_id)
        for row_id, (group, value) in enumerate([*rows, ("single", 2.0)])
    ]


@pytest.fixture
def numbers(spark, values):
    return spark.createDataFrame(values, "g string, value double, n long")


def get_ranked_ids(values: list[tuple], group: str | None) -> list[int]:
    return [
        row_id
        for _, row_id in sorted(
            (-value, row_id) for g, value, row_id in values if g == group
        )
    ]


def max_partition_fraction(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_row_numbers_per_group(numbers, values, either_join):
    groups = [get_ranked_ids(values, group) for group in {row[0] for row in values}]
    expected = sorted(
        (row_id, position, len(group))
        for group in groups
        for position, row_id in enumerate(group, 1)
    )
    assert (
        to_sorted_tuples(
            ordering.add_row_numbers(numbers, [F.desc("value"), "n"], ["g"]),
            "n",
            "position",
            "group_size",
        )
        == expected
    )


def test_global_row_numbers_are_ordered_across_partitions(numbers, values):
    ranked_df = ordering.add_row_numbers(numbers, ["value", "n"])
    assert [row.position for row in ranked_df.collect()] == list(
        range(1, len(values) + 1)
    )
    assert max_partition_fraction(ranked_df) < 0.25


def test_running_totals(numbers, values, either_join):
    groups = [get_ranked_ids(values, group) for group in {row[0] for row in values}]
    expected = sorted(
        (n, total, sum(group))
        for group in groups
        for n, total in zip(group, accumulate(group))
    )
    totals_df = ordering.add_running_totals(
        numbers, ["n"], [F.desc("value"), "n"], ["g"]
    )
    assert to_sorted_tuples(totals_df, "n", "n_so_far", "n_total") == expected


@pytest.mark.parametrize("percent", [0, 50, 96, 100])
def test_exact_percentiles_match_numpy(numbers, values, percent):
    groups = {group for group, _, _ in values}
    expected = {
        group: np.percentile([value for g, value, _ in values if g == group], percent)
        for group in groups
    }
    assert dict(
        ordering.compute_exact_percentile(numbers, "value", percent, ["g"]).collect()
    ) == pytest.approx(expected)


def test_task_retries_do_not_affect_output(spark, numbers, values, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    def inject_task_failures(df):
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    stored_df = ParquetTable(spark, str(tmp_path)).replace(
        inject_task_failures(
            ordering.add_row_numbers(inject_task_failures(numbers), ["n"])
        )
    )
    assert to_sorted_tuples(stored_df, "n", "position") == [
        (i, i + 1) for i in range(len(values))
    ]


def test_collect_bounded_raises_when_limit_is_exceeded(numbers):
    with pytest.raises(InputError, match="More than 5 things"):
        sizing.collect_bounded(numbers, 5, "things")


@pytest.fixture
def skewed_sessions(spark):
    return spark.range(90_000, numPartitions=4).selectExpr(
        "string(id) AS session_id",
        "if(id % 3 = 0, 'shared', string(id % 2999)) AS user_id",
        "TIMESTAMP_NTZ '2026-01-01 00:00:00' + id * INTERVAL 7 SECONDS AS session_start",
        "id % 5 - 2D AS net_loss",
        "0 AS after_loss_return",
    )


def test_hot_key_is_detected_and_spread_across_partitions(spark, skewed_sessions):
    assert skew.find_hot_users(skewed_sessions) == ["shared"]
    assert (
        max_partition_fraction(
            losses.match_previous_losing_session(skewed_sessions).checkpoint()
        )
        < 0.2
    )
    lookup_df = skewed_sessions.select("user_id").distinct()
    assert (
        max_partition_fraction(
            skew.salted_join(
                skewed_sessions, lookup_df, ["shared"], "session_id", "inner"
            )
        )
        < 0.2
    )


def test_more_partitions_salt_more_keys_with_bounded_lookup_replication(
    spark, skewed_sessions, monkeypatch, configure
):
    monkeypatch.setattr(skew, "SCOUTED_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_USER_ROWS", 1)
    configure("spark.sql.shuffle.partitions", 300)
    configure("spark.sql.adaptive.coalescePartitions.enabled", True)
    hot_users = skew.find_hot_users(skewed_sessions)
    assert len(hot_users) == 1_200 and hot_users[0] == "shared"
    lookup_df = skewed_sessions.select("user_id").distinct()
    assert (
        skew.salted_join(
            skewed_sessions, lookup_df, hot_users, "session_id", "inner"
        ).count()
        == 90_000
    )
    # A right join with an empty left side emits each replicated lookup row once.
    # Using the same salt count for every hot key would produce 11 million rows.
    assert (
        skew.salted_join(
            skewed_sessions.limit(0), lookup_df, hot_users, "session_id", "right"
        ).count()
        < 80_000
    )
