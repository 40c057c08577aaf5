import pytest
from pyspark.sql import functions as F

from riskloom.llm.corpus import deduplicate_by_id
from riskloom.llm.skew import join_skewed
from riskloom.llm.storage import materialize
from tests.compare import assert_same_rows, to_sorted_tuples

ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame (a third of the keys are 0, a few are null) and a lookup missing every seventh key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 1000 != 1 THEN id % 2000 END AS key"
    )
    df = spark.range(ROWS, numPartitions=8).selectExpr("id", key_expr)
    return df, materialize(
        df.groupBy("key").count().filter("key IS NULL OR key % 7 != 6")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skewed_join_matches_regular_join(skewed, like_a_cluster, how):
    df, lookup = skewed
    for left, right in ((df, lookup), (df.limit(0), lookup), (df, lookup.limit(0))):
        assert_same_rows(
            join_skewed(left, right, "key", "count", how), left.join(right, "key", how)
        )


def test_hot_key_is_spread_across_partitions_without_aqe(
    skewed, like_a_cluster, configure
):
    configure("spark.sql.adaptive.enabled", False)
    df, lookup = skewed

    def max_partition_size(joined) -> int:
        partition_counts = (
            joined.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        return partition_counts.agg(F.max("count")).first()[0]

    assert max_partition_size(df.join(lookup, "key")) > ROWS / 3
    assert max_partition_size(join_skewed(df, lookup, "key", "count")) < ROWS / 8


def test_deduplication_collapses_hot_id_and_keeps_null_ids(skewed, like_a_cluster):
    df, _ = skewed
    input_rows = to_sorted_tuples(df, "key", "id")
    max_id_by_key = dict(row for row in input_rows if row[0] is not None)
    null_key_rows = [row for row in input_rows if row[0] is None]
    result = deduplicate_by_id(
        df.union(df.sparkSession.range(1).selectExpr("id", "9999 AS key")), "key", "id"
    )
    assert result.columns == df.columns
    assert to_sorted_tuples(result, "key", "id") == [
        *null_key_rows,
        *max_id_by_key.items(),
        (9999, 0),
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_breaks_ties_deterministically_and_logs_dropped_count(
    spark, caplog, step
):
    rows = [
        (1, "same", "a", {"k": 1}),
        (1, "same", "b", {"k": 2}),
        (1, "same", "b", {"k": 1}),
        (1, "less", "z", None),
    ]
    docs = spark.createDataFrame(
        rows[::step], "doc_id long, text string, source string, tags map<string,int>"
    )
    assert (
        deduplicate_by_id(docs.coalesce(1)).collect() == [rows[1]]
        and "3 rows give way" in caplog.text
    )
