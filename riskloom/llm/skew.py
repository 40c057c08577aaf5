"""Lookup joins for skewed data, where a large fraction of rows may share the same join key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS_PER_PARTITION = 4


def join_skewed(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str, how: str = "inner"
) -> DataFrame:
    """Join skewed `df` to a narrow `lookup` table with an inner, left or left anti join.

    `lookup` must have one row per `key`, with `count_col` holding that key's row count in `df`. The hottest keys, four
    per shuffle partition, are broadcast so their rows are not shuffled. Every other key in `lookup` then accounts for
    less than a quarter of an average partition and uses a regular join. As in any join, null keys never match. Both
    inputs are read more than once and should be materialized.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = F.broadcast(
        lookup.orderBy(F.desc(count_col), key).limit(
            HOT_KEYS_PER_PARTITION * num_partitions
        )
    )
    non_skewed = df.join(hot_keys, key, "left_anti").join(lookup, key, how)
    return (
        non_skewed
        if how == "left_anti"
        else non_skewed.unionByName(df.join(hot_keys, key))
    )
