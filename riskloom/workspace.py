"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import files

_folders_allocated_in_run: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session in a single process may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def allocate_folder(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Return a unique path under `parent`, which defaults to the shared folder."""
    folder = f"{parent or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    _folders_allocated_in_run.add(folder)
    return folder


def delete_allocated_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder returned by `allocate_folder` during this run. Any other path is ignored."""
    if folder in _folders_allocated_in_run:
        _folders_allocated_in_run.remove(folder)
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, freezing its partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. Use this for wide tables whose readers benefit from column pruning."""
    spark = df.sparkSession
    folder = allocate_folder(spark, "table")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
