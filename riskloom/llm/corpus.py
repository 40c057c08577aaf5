"""Corpus loading and the id, text and column name helpers shared by all operators."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.skew import join_skewed
from riskloom.llm.storage import materialize
from riskloom.sources import files

_log = logging.getLogger(__name__)

# Default Parquet row group size. A smaller file is read by a single task, regardless of how Spark splits it.
_ROW_GROUP_BYTES = 128 * 2**20
_SAMPLES_PER_RANGE = 16
MAX_ID_RANGES = 2**16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read NAME.parquet, repartitioning it if it has too few row groups to use all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < parallelism
        and files.size(spark, path) < _ROW_GROUP_BYTES
    ):
        return df.repartition(parallelism)
    return df


def sanitize_text(column: str = "text") -> Column:
    """Return the text for character-level operators. Null becomes empty, and malformed UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_bytes() -> Column:
    """Return the text as binary for byte-level operators. Null becomes empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def held_out(num_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, which no model trains on. Rows with a null id are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0,
        F.lit(True),
    )


def temp_column_name() -> str:
    """Generate a random temporary column name to avoid collisions with input columns."""
    return f"work_{uuid.uuid4().int % 10**12}"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than once per reference or array element."""
    return F.transform(F.array(value), func)[0]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` to `df` as a top-level column."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest `content_col`. All rows with a null key are kept.

    Ties are broken by the greatest JSON representation of the row. The number of dropped rows is logged as a warning.
    Only the keys are shuffled to detect duplicates. Rows with a heavily skewed key are reduced map-side.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    count_col = temp_column_name()
    duplicate_keys_df = (
        keyed_df.groupBy(key)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > 1)
    )
    if duplicate_keys_df.isEmpty():
        return df
    duplicate_keys_df = materialize(duplicate_keys_df)
    _log.warning(
        "%d rows give way to another with their %s",
        duplicate_keys_df.agg(F.sum(F.col(count_col) - 1)).first()[0],
        key,
    )
    unique_df, duplicates_df = (
        join_skewed(keyed_df, duplicate_keys_df, key, count_col, how)
        for how in ("left_anti", "inner")
    )
    deduped_df = (
        duplicates_df.drop(count_col)
        .groupBy(key)
        .agg(F.max_by(F.struct("*"), F.struct(content_col, F.to_json(F.struct("*")))))
    )
    return (
        df.filter(F.col(key).isNull())
        .unionByName(unique_df)
        .unionByName(deduped_df.toDF(key, "row").select("row.*"))
    )


def compute_id_boundaries(docs: DataFrame, n_ranges: int) -> list[int]:
    """Return sorted start ids for up to `n_ranges` ranges of roughly equal row count. The first is the minimum id."""
    n_ranges = min(n_ranges, MAX_ID_RANGES)
    ids_df = docs.select("doc_id").dropna()
    sample_df = ids_df.orderBy(F.xxhash64("doc_id")).limit(
        max(4096, n_ranges * _SAMPLES_PER_RANGE)
    )
    sampled_ids = sorted(
        {
            row[0]
            for row in sample_df.union(ids_df.agg(F.min("doc_id")).dropna()).collect()
        }
    )
    return sampled_ids[:: -(-len(sampled_ids) // n_ranges)] if sampled_ids else []
