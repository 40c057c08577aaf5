"""Persist tables and fitted models to shared storage, so they survive executor loss and leave no shuffle files."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from io import BytesIO
from threading import get_ident

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from riskloom.workspace import delete_allocated_folder, allocate_folder

_WRITE_SETTINGS = {
    # Spark would otherwise keep a finished write's shuffle files until a later garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark would otherwise re-sort already sorted buckets before a sort-merge join.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}

# Maps each thread id to the folders to delete when its innermost `cleanup_scope` exits.
_pending_cleanup: dict[int, list[str]] = {}


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Compute `rows` once into a new Parquet folder, by default under `spark.checkpoint.dir`."""
    spark = rows.sparkSession
    if path is None:
        path = allocate_folder(spark, "corpus")
        _pending_cleanup.get(get_ident(), []).append(path)
    with _override_write_settings(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cleanup_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that `materialize` allocated within the block. Explicit paths are not deleted."""
    outer_folders = _pending_cleanup.get(get_ident(), [])
    folders = _pending_cleanup[get_ident()] = []
    try:
        yield
    finally:
        _pending_cleanup[get_ident()] = outer_folders
        for folder in folders:
            delete_allocated_folder(spark, folder)


def write_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write a model's arrays, which must be of bounded size, as a NumPy archive in a new Parquet folder."""
    archive = BytesIO()
    np.savez(archive, **arrays)
    materialize(
        spark.createDataFrame(pa.table({"archive": [archive.getvalue()]})), path
    )


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the saved arrays by name. Pickle is disabled, so loading them cannot execute stored code."""
    return dict(
        np.load(BytesIO(spark.read.parquet(path).first().archive), allow_pickle=False)
    )


def write_bucketed(
    rows: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write `rows` as Parquet, bucketed and sorted by `keys`."""
    spark = rows.sparkSession
    with _temp_catalog_table(spark) as table_name, _override_write_settings(spark):
        rows.write.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(
            table_name, "parquet", path=path, compression="zstd"
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read `write_bucketed` output with its bucket spec, so Spark can group or join on `keys` without a shuffle."""
    bucket_spec = f"CLUSTERED BY ({', '.join(keys)}) SORTED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only reads bucketing metadata from its catalog. Dropping an external table leaves its files in place.
    """
    table_name = f"shards_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def _override_write_settings(spark: SparkSession) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in _WRITE_SETTINGS}
    try:
        for name, value in _WRITE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
