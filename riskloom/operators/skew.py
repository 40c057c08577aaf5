"""Skew-resistant joins and running totals for data where one user, such as a shared account, has many of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.domain import SEED
from riskloom.functions.literals import typed_literal
from riskloom.operators.sizing import try_broadcast
from riskloom.workspace import checkpoint

HOT_USER_ROWS = 5_000
HOT_USERS_PER_PARTITION = 4
SCOUTED_FRACTION = 0.01

# Salts per shuffle partition for a user who has all the rows, so the salt count scales with the job size.
SALTS_PER_PARTITION = 32
SLICE_SECONDS = 600


def find_hot_users(df: DataFrame) -> list[str]:
    """Return hot user IDs by descending row count, estimated from a sample. They affect partitioning, never results.

    The list size scales with the job: an omitted user has few rows, or less than a quarter of a shuffle partition.
    """
    counts = (
        df.select("user_id").sample(SCOUTED_FRACTION, SEED).groupBy("user_id").count()
    )
    candidates = counts.filter(
        f"user_id IS NOT NULL AND count >= {HOT_USER_ROWS * SCOUTED_FRACTION}"
    )
    top_users = candidates.orderBy(F.desc("count")).limit(
        HOT_USERS_PER_PARTITION * _get_shuffle_partitions(df)
    )
    return [row.user_id for row in top_users.collect()]


def salted_join(
    df: DataFrame, lookup_df: DataFrame, hot: Sequence[str], salt_column: str, how: str
) -> DataFrame:
    """Inner or left join on `user_id`, salting the rows of `hot` users and replicating their lookup rows per salt.

    The n-th hottest user has at most 1/n of the rows, so it gets 1/n of the salts.
    """
    if not hot:
        return df.join(lookup_df, "user_id", how)
    rank = F.array_position(typed_literal(list(hot), "array<string>"), F.col("user_id"))
    hot_salts = F.ceil(
        SALTS_PER_PARTITION * _get_shuffle_partitions(df) / F.greatest(rank, F.lit(1))
    ).cast("int")
    num_salts = F.when(F.col("user_id").isin(*hot), hot_salts).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_column), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, ["user_id", "_salt"], how).drop("_salt")


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Inner or left join to a `lookup_df` of any size, where `df` may be skewed on one key value or on null.

    A small lookup is broadcast. Otherwise, keys with more rows than an average shuffle partition are salted in
    proportion to their row count. There are fewer such keys than partitions, which bounds both the broadcast of their
    hashes and the replication of their lookup rows.
    """
    if (broadcast_df := try_broadcast(lookup_df)) is not None:
        return df.join(broadcast_df, key, how)
    rows_per_partition = max(df.count(), 1) / _get_shuffle_partitions(df)
    counts = (
        df.groupBy(F.xxhash64(key).alias("_hash"))
        .count()
        .filter(F.col("count") > rows_per_partition)
    )
    num_salts = (
        F.ceil(SALTS_PER_PARTITION * F.col("count") / rows_per_partition)
        .cast("int")
        .alias("_salts")
    )
    hot_keys = F.broadcast(checkpoint(counts.select("_hash", num_salts)))
    df, lookup_df = (
        side.withColumn("_hash", F.xxhash64(key))
        .join(hot_keys, "_hash", "left")
        .fillna(1, ["_salts"])
        .drop("_hash")
        for side in (df, lookup_df)
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash("*"), "_salts")).drop("_salts")
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    ).drop("_salts")
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def accumulate_per_user(
    events: DataFrame,
    columns: Sequence[str],
    agg_func: Callable[[str], Column],
    hot: Sequence[str],
    strictly_earlier: bool = False,
) -> DataFrame:
    """Replace `columns` with their running `F.sum` or `F.max` over each user's events, ordered by `second`.

    Events of `hot` users are partitioned into short time slices that are processed in parallel. Each slice is
    preceded by a temporary carry-in row holding the aggregate of all earlier slices.
    """
    frame = (Window.unboundedPreceding, -1 if strictly_earlier else Window.currentRow)
    if not hot:
        running_window = (
            Window.partitionBy("user_id").orderBy("second").rangeBetween(*frame)
        )
        return events.withColumns(
            {name: agg_func(name).over(running_window) for name in columns}
        )

    is_hot = F.col("user_id").isin(*hot)
    sliced_df = events.withColumn(
        "_slice", F.when(is_hot, F.expr(f"second - pmod(second, {SLICE_SECONDS})"))
    )
    earlier_slices = (
        Window.partitionBy("user_id")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = (
        sliced_df.filter(is_hot)
        .groupBy("user_id", "_slice")
        .agg(*(agg_func(name).alias(name) for name in columns))
        .withColumns({name: agg_func(name).over(earlier_slices) for name in columns})
        .selectExpr("*", "_slice - 1 AS second", "true AS _opening")
    )
    running_window = (
        Window.partitionBy("user_id", "_slice").orderBy("second").rangeBetween(*frame)
    )
    return (
        sliced_df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(running_window) for name in columns})
        .filter("_opening IS NULL")
        .drop("_slice", "_opening")
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
