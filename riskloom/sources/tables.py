"""Locate, read and validate the input tables."""

from collections.abc import Container, Mapping
from datetime import date, datetime, timedelta
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.domain import InputError
from riskloom.functions.clock import parse_date
from riskloom.session import run_concurrently
from riskloom.sources import files
from riskloom.sources.outputs import CSV_READ_OPTIONS, ParquetTable
from riskloom.sources.schemas import EXTRA_COLUMNS, OPTIONAL_COLUMNS, SCHEMAS, to_ddl

# Tables whose text fields may contain newlines. Their CSV files are not splittable across tasks.
_FREE_TEXT_TABLES = ("alert_reviews", "intervention_policies", "driver_phrases")


class Inputs:
    """Read the tables in `data_dir` with their declared schemas.

    A table is `NAME.parquet` or `NAME.csv` (a file or a folder), or a `NAME` table published by another job.
    `data_dir` may be a comma-separated list of folders, which are searched in order.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        is_folder_list = "," in str(data_dir) and not files.exists(spark, str(data_dir))
        self.folders = [
            folder.rstrip("/")
            for folder in (data_dir.split(",") if is_folder_list else [str(data_dir)])
        ]

    def __getitem__(self, name: str) -> DataFrame:
        path = self._required_path(name)
        if path.endswith(name):
            return _conform_to_schema(ParquetTable(self.spark, path).read(), name)
        return _conform_to_schema(
            self._configured(self.spark.read, name, path).load(path), name
        )

    def of_user(self, name: str, user_id: str | None) -> DataFrame:
        """Return one user's rows. For a published table sorted by user, only the matching Parquet pages are read."""
        path = self._required_path(name)
        if path.endswith(name):
            return _conform_to_schema(
                ParquetTable(self.spark, path).read(user_id=user_id), name
            )
        return self[name].filter(F.col("user_id") == F.lit(user_id))

    def expired_sessions(self) -> DataFrame | None:
        """Return the per-user summaries of the sessions that retention removed from `play_sessions`, if any."""
        table = self._stored_sessions()
        return table and read_session_summaries(table)

    def session_dates(self) -> list[str]:
        """Return the date partitions of `play_sessions`, or an empty list if it is not a published table."""
        table = self._stored_sessions()
        return table.partitions() if table else []

    def sessions_kept_from(self) -> date | None:
        """Return the date before which `play_sessions` rows have expired, or None if retention was never applied."""
        table = self._stored_sessions()
        return table and parse_date(table.notes().get("kept_from"))

    def require_sessions_back_to(self, end: datetime | None, days: int) -> None:
        """Raise `InputError` if the lookback of `days` days before `end` extends past the retention boundary."""
        retention_start = self.sessions_kept_from()
        if (
            retention_start
            and end
            and (lookback_start := end.date() - timedelta(days)) < retention_start
        ):
            raise InputError(
                f"The job needs the sessions since {lookback_start}, but those before {retention_start} have expired"
            )

    def raw(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the source tables for features: accounts, sessions and the optional audit profiles."""
        return (
            self["user_accounts"],
            self["play_sessions"],
            self.optional("audit_profiles"),
        )

    def optional(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it is missing."""
        if self._path(name):
            return self[name]
        return self.spark.range(0).selectExpr(*_build_null_column_exprs(SCHEMAS[name]))

    def published(self, name: str) -> ParquetTable | None:
        """Return the table that another job published under this name, or None if there is none."""
        tables = (
            ParquetTable(self.spark, f"{folder}/{name}") for folder in self.folders
        )
        return next((table for table in tables if table.exists()), None)

    def state(self, *names: str) -> dict[str, list | None]:
        """Return a fingerprint of each table for change detection, computed from metadata without reading rows."""

        def get_fingerprint(name: str) -> list | None:
            path = self._path(name)
            if not path or path.endswith(name):
                return path and [path, ParquetTable(self.spark, path).version()]
            files_df = self.spark.read.format("binaryFile").load(path)
            return list(
                files_df.selectExpr(
                    "count(*)", "bit_xor(xxhash64(path, modificationTime, length))"
                ).first()
            )

        return {name: get_fingerprint(name) for name in names}

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet or CSV table as a file stream that picks up new files."""
        path = self._required_path(name)
        if path.endswith(name):
            raise InputError(
                f"{path} is a published table, which cannot be read as a stream"
            )
        reader = self._configured(self.spark.readStream, name, path)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source accepts a folder or a glob, but not the path of a single file.
        return _conform_to_schema(
            reader.load(
                path
                if files.is_directory(self.spark, path)
                else f"{path[:-1]}[{path[-1]}]"
            ),
            name,
        )

    def missing(self, *names: str) -> list[str]:
        return [name for name in names if not self._path(name)]

    def require(self, *names: str) -> None:
        """Raise a single `InputError` listing all missing tables, if any."""
        raise_if_inputs_missing(self.missing(*names))

    def validate(self, *names: str) -> None:
        """Raise a single `InputError` listing all missing tables, missing columns and type mismatches, if any."""
        errors_per_table = run_concurrently(
            self.spark, *(lambda name=name: self._problems(name) for name in names)
        )
        _raise_if_inputs_invalid(
            [error for table_errors in errors_per_table for error in table_errors]
        )

    def _stored_sessions(self) -> ParquetTable | None:
        path = self._path("play_sessions")
        return (
            ParquetTable(self.spark, path)
            if path and path.endswith("play_sessions")
            else None
        )

    def _problems(self, name: str) -> list[str]:
        path = self._path(name)
        return (
            _find_schema_mismatches(self._stored_columns(name, path), name)
            if path
            else [f"{name} is missing"]
        )

    def _stored_columns(self, name: str, path: str) -> dict[str, str]:
        if path.endswith(".csv"):
            header = self.spark.read.csv(path, header=True).columns
            return {column: SCHEMAS[name].get(column, "string") for column in header}
        df = (
            self.spark.read.parquet(path)
            if path.endswith(".parquet")
            else ParquetTable(self.spark, path).read()
        )
        return dict(df.dtypes)

    def _configured(self, reader, name: str, path: str):
        if path.endswith(".parquet"):
            columns = _resolve_parquet_columns(
                self.spark, name, path, files.get_modification_time(self.spark, path)
            )
            return reader.format("parquet").schema(to_ddl(columns))
        options = {**CSV_READ_OPTIONS, "multiLine": name in _FREE_TEXT_TABLES}
        return (
            reader.format("csv")
            .options(**options)
            .schema(to_ddl(self._stored_columns(name, path)))
        )

    def _path(self, name: str) -> str | None:
        for folder in self.folders:
            for path in (f"{folder}/{name}.parquet", f"{folder}/{name}.csv"):
                if files.exists(self.spark, path):
                    return path
            if ParquetTable(self.spark, f"{folder}/{name}").exists():
                return f"{folder}/{name}"
        return None

    def _required_path(self, name: str) -> str:
        path = self._path(name)
        if not path:
            raise InputError(f"Missing input: {name} in {', '.join(self.folders)}")
        return path


def read_session_summaries(sessions_table: ParquetTable) -> DataFrame | None:
    """Read the summaries referenced by the session table's metadata, so that one commit updates both atomically."""
    folder = sessions_table.notes().get("summaries")
    return folder and sessions_table.spark.read.parquet(
        f"{sessions_table.path.rpartition('/')[0]}/{folder}"
    )


def raise_if_inputs_missing(missing_tables: list[str]) -> None:
    if missing_tables:
        raise InputError(f"Missing inputs: {', '.join(missing_tables)}")


def _raise_if_inputs_invalid(errors: list[str]) -> None:
    if errors:
        raise InputError("Unusable inputs: " + "; ".join(errors))


@lru_cache(maxsize=256)
def _resolve_parquet_columns(
    spark: SparkSession, name: str, path: str, modified: int
) -> dict[str, str]:
    """Return the read schema. Validates once per modification time, since a missing column would read as null."""
    try:
        actual_columns = spark.read.parquet(path).columns
    except AnalysisException as error:
        # Treat a folder with no files yet as an empty table.
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return SCHEMAS[name]
        raise
    _raise_if_inputs_invalid(
        _find_schema_mismatches(
            {column: SCHEMAS[name].get(column) for column in actual_columns}, name
        )
    )
    return SCHEMAS[name] | _get_extra_columns(name, actual_columns)


def _get_extra_columns(name: str, actual_columns: Container[str]) -> dict[str, str]:
    return {
        column: data_type
        for column, data_type in EXTRA_COLUMNS.get(name, {}).items()
        if column in actual_columns
    }


def _find_schema_mismatches(actual_schema: Mapping[str, str], name: str) -> list[str]:
    return [
        f"{name}.{column} is {actual_schema.get(column, 'missing')}, expected {data_type}"
        for column, data_type in SCHEMAS[name].items()
        if actual_schema.get(column) != data_type
        and (column in actual_schema or (name, column) not in OPTIONAL_COLUMNS)
    ]


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate the schema and select the declared and known extra columns. Missing optional columns become null."""
    actual_schema = dict(df.dtypes)
    expected_schema = SCHEMAS[name]
    _raise_if_inputs_invalid(_find_schema_mismatches(actual_schema, name))
    if list(actual_schema) == list(expected_schema):
        return df
    missing_columns = {
        column: data_type
        for column, data_type in expected_schema.items()
        if column not in actual_schema
    }
    return df.selectExpr("*", *_build_null_column_exprs(missing_columns)).select(
        *expected_schema, *_get_extra_columns(name, actual_schema)
    )


def _build_null_column_exprs(columns: Mapping[str, str]) -> list[str]:
    return [
        f"CAST(NULL AS {data_type}) AS {column}"
        for column, data_type in columns.items()
    ]
