"""Versioned outputs with atomic commits.

A job writes to a new folder under the output's path, then adds a numbered file to `_commits/` that lists the
folders making up the output. Readers use the latest commit, so they never see partial writes, and an interrupted job
leaves the previous version intact. Nothing is overwritten or deleted: `superseded()` lists the folders that the
storage owner may expire. Each output supports only one writer at a time.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.domain import InputError
from riskloom.operators.sifting import BloomFilter
from riskloom.operators.sizing import try_broadcast
from riskloom.sources import files
from riskloom.workspace import allocate_folder

# RFC 4180 with a header. The sentinel null value keeps quoted empty strings distinct from nulls.
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\0",
    "enforceSchema": False,
    "mode": "FAILFAST",
}
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# When a table or partition spans more folders than this, its newest folders are compacted.
MAX_FOLDERS = 16

# Upserting a row with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "tombstone"

# Point lookups in a sorted table read whole pages, so keep pages far smaller than Parquet's default of 20,000 rows.
ROWS_PER_PAGE = 256

# Folders are named as Hive-style partitions of this column, so a single scan reads them all with their write order.
_WRITE_ID_COLUMN = "write_id"
# Spark's name for the partition of null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class VersionedOutput:
    """An output path versioned by a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits."""
        latest_commit = next(
            files.glob_names_descending(self.spark, f"{self.path}/_commits/*.json"),
            "0.json",
        )
        return int(latest_commit.removesuffix(".json"))

    def exists(self) -> bool:
        return bool(self._state()["folders"])

    def notes(self) -> dict[str, Any]:
        """Return the writer's metadata from the latest commit, such as the last batch applied."""
        return self._state()["notes"]

    def folder(self) -> str:
        """Return the current data folder of an output that is always fully overwritten."""
        return self.current()[0]

    def current(self) -> tuple[str, dict[str, Any]]:
        """Return `folder` and `notes`, both read from the same commit."""
        state = self._published_state()
        return f"{self.path}/{state['folders'][0]}", state["notes"]

    def publish(self, write_fn: Callable[[str], None], **commit_fields: Any) -> None:
        """Call `write_fn` with a new folder path, then commit that folder as the entire output."""
        version = self.version()
        folder_name = self._new_name(version)
        write_fn(f"{self.path}/{folder_name}")
        self._commit(version, folders=[folder_name], **commit_fields)

    def restore(self, version: int) -> None:
        """Roll back to an earlier version by committing its state again."""
        current_version = self.version()
        if current_version != version:
            self._commit(current_version, **self._state(version))

    def superseded(self) -> list[str]:
        """List the folders that the latest commit does not reference. Call only while no job is writing this output."""
        referenced = set(self._state()["folders"])
        partly_referenced, unreferenced = {
            folder.split("/")[0] for folder in referenced
        } - referenced, []
        for name in files.glob_names_descending(
            self.spark, f"{self.path}/{_WRITE_ID_COLUMN}=*"
        ):
            subdirs = (
                files.glob_names_descending(self.spark, f"{self.path}/{name}/*=*")
                if name in partly_referenced
                else None
            )
            unreferenced += (
                [name]
                if subdirs is None
                else [f"{name}/{subdir}" for subdir in subdirs]
            )
        return [
            f"{self.path}/{folder}"
            for folder in unreferenced
            if folder not in referenced
        ]

    @staticmethod
    def _new_name(previous_version: int) -> str:
        return f"{_WRITE_ID_COLUMN}={previous_version + 1:010d}-{uuid.uuid4().hex[:12]}"

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _commit(self, previous_version: int, **state: Any) -> None:
        state = {"notes": {}, **state, "version": previous_version + 1}
        files.write_new_text(
            self.spark,
            self._commit_path(state["version"]),
            json.dumps(state, default=str),
        )

    def _state(self, version: int | None = None) -> dict[str, Any]:
        version = self.version() if version is None else version
        if version == 0:
            return {"version": 0, "folders": [], "notes": {}}
        return json.loads(files.read_text(self.spark, self._commit_path(version)))

    def _published_state(self) -> dict[str, Any]:
        state = self._state()
        if not state["folders"]:
            raise InputError(f"Nothing is published at {self.path}")
        return state


class JsonDocument(VersionedOutput):
    """A small JSON document, such as metrics, metadata or model parameters."""

    def write(self, content: dict[str, Any]) -> None:
        text = json.dumps(content, ensure_ascii=False, default=str)
        self.publish(
            lambda folder: files.write_new_text(
                self.spark, f"{folder}/document.json", text
            )
        )

    def read(self) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, f"{self.folder()}/document.json"))


class CsvReport(VersionedOutput):
    """A UTF-8 CSV report with a header. Sort order is preserved across part files."""

    def write(self, df: DataFrame, decimals: int | None = None) -> None:
        if decimals is not None:
            double_columns = [
                name for name, data_type in df.dtypes if data_type == "double"
            ]
            df = df.withColumns(
                {name: F.expr(f"bround({name}, {decimals})") for name in double_columns}
            )
        self.publish(
            df.write.options(**CSV_WRITE_OPTIONS).csv, schema=df.schema.jsonValue()
        )

    def read(self) -> DataFrame:
        schema = StructType.fromJson(self._published_state()["schema"])
        return (
            self.spark.read.schema(schema)
            .options(**CSV_READ_OPTIONS, multiLine=True)
            .csv(self.folder())
        )


class ParquetTable(VersionedOutput):
    """A Parquet table, optionally partitioned on write by the date or plain string column `partition`.

    With `sorted_by`, each partition is sorted by those columns and written with a Bloom filter on the first,
    so a filter on that column skips non-matching files and pages.

    Extra keyword arguments to the write methods are committed with the data as metadata (see `notes`).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str | None = None,
        sorted_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.partition = partition
        self.sorted_by = sorted_by

    def read(self, **filters: Any) -> DataFrame:
        """Read the table with optional equality filters. Filters on key columns are pushed down to the upsert scan."""
        state = self._published_state()
        key_filters = {
            name: value
            for name, value in filters.items()
            if name in (state.get("key") or ())
        }
        return _drop_tombstones(
            _filter_equal_to(
                self._rows(state, state["folders"], **key_filters), filters
            )
        )

    def read_in_bulk(self) -> DataFrame:
        """Read all rows for a large scan. The upserted keys are evaluated first to avoid shuffling the whole table."""
        state = self._published_state()
        return _drop_tombstones(self._rows(state, state["folders"], in_bulk=True))

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with `df`, and return it as read back from storage."""
        self._write(self._state(), df, lambda new_folders: new_folders, notes=notes)
        return self.read()

    def replace_with_ranges(self, df: DataFrame, **notes: Any) -> DataFrame:
        """`replace` without a shuffle, for a `df` that is already range-partitioned by `partition` and `sorted_by`."""
        self._write(
            self._state(),
            df,
            lambda new_folders: new_folders,
            in_ranges=True,
            notes=notes,
        )
        return self.read()

    def append(self, df: DataFrame, **notes: Any) -> None:
        self._add(df, [], notes)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        num_tasks: int | None = None,
        **notes: Any,
    ) -> None:
        """Insert, update or delete rows by a unique key that includes any partition column. Only `df` is written.

        Spark sizes tasks by bytes, so set `num_tasks` when writing few rows to many partitions of a sorted table.
        """
        self._add(df, list(key), notes, num_tasks)

    def replace_partitions(
        self, df: DataFrame, partitions_to_clear: Iterable[Any] = (), **notes: Any
    ) -> DataFrame:
        """Overwrite only the partitions present in `df` or listed in `partitions_to_clear`. Return `df` as stored."""
        state = self._state()
        cleared_partitions = {
            f"{self.partition}={_NULL_PARTITION if value is None else value}"
            for value in partitions_to_clear
        }

        def add_retained_folders(new_folders: list[str]) -> list[str]:
            replaced_partitions = cleared_partitions | set(
                map(_parse_partition, new_folders)
            )
            return [
                folder
                for folder in state["folders"]
                if _parse_partition(folder) not in replaced_partitions
            ] + new_folders

        new_folders = self._write(
            state, df, add_retained_folders, key=state.get("key"), notes=notes
        )
        return _drop_tombstones(self._rows(self._state(), new_folders))

    def compact(self) -> None:
        """Compact each partition that spans several folders into one folder, so that reading it needs no join."""
        state = self._published_state()
        if folders := [
            folder
            for group in _group_by_partition(state["folders"])
            if len(group) > 1
            for folder in group
        ]:
            self._rewrite(state, folders, _drop_tombstones(self._rows(state, folders)))

    def partitions(self) -> list[str]:
        """Return the sorted, non-null partition values."""
        values = {
            _parse_partition(folder).partition("=")[2]
            for folder in self._state()["folders"]
        }
        return sorted(values - {"", _NULL_PARTITION})

    def delete(self, keys_df: DataFrame) -> None:
        """Delete rows matching `keys_df` from an unpartitioned, append-written table by rewriting their folders."""
        state = self._published_state()
        write_ids_df = (
            self._scan(state, state["folders"])
            .join(keys_df, keys_df.columns, "left_semi")
            .select(_WRITE_ID_COLUMN)
            .distinct()
        )
        if folders := [
            f"{_WRITE_ID_COLUMN}={write_id}" for (write_id,) in write_ids_df.collect()
        ]:
            df = self._rows(state, folders)
            self._rewrite(
                state,
                folders,
                df.join(keys_df, keys_df.columns, "left_anti").select(df.columns),
            )

    def _add(
        self,
        df: DataFrame,
        key: list[str],
        notes: dict[str, Any],
        num_tasks: int | None = None,
    ) -> None:
        previous_state = self._state()
        self._write(
            previous_state,
            df,
            lambda new_folders: previous_state["folders"] + new_folders,
            num_tasks,
            key=key,
            notes=notes,
        )
        state = self._state()
        fragmented_partitions = (
            folders
            for folders in _group_by_partition(state["folders"])
            if len(folders) > MAX_FOLDERS
        )
        if folders_to_compact := [
            folder
            for folders in fragmented_partitions
            for folder in self._worth_merging(folders)
        ]:
            self._rewrite(
                state, folders_to_compact, self._rows(state, folders_to_compact)
            )

    def _worth_merging(self, folders: list[str]) -> list[str]:
        """Select the newest folders for compaction, stopping at one that is more than twice their combined size.

        This keeps the cost of compaction proportional to the data added.
        """
        sizes = [files.size(self.spark, f"{self.path}/{folder}") for folder in folders]
        start = len(folders) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return folders[start:]

    def _rewrite(
        self, state: dict[str, Any], folders: list[str], df: DataFrame
    ) -> None:
        retained_folders = sorted(set(state["folders"]) - set(folders))
        self._write(
            state,
            df,
            lambda new_folders: retained_folders + new_folders,
            key=state.get("key"),
            notes=state["notes"],
        )

    def _write(
        self,
        state: dict[str, Any],
        df: DataFrame,
        get_commit_folders: Callable[[list[str]], list[str]],
        num_tasks: int | None = None,
        in_ranges: bool = False,
        **commit_fields: Any,
    ) -> list[str]:
        """Write `df` to new folders, commit `get_commit_folders(new_folders)`, and return the new folders."""
        folder_name = self._new_name(state["version"])
        path = f"{self.path}/{folder_name}"
        new_folders = [folder_name]
        self._writer(df, num_tasks, in_ranges).parquet(path, partitionBy=self.partition)
        if self.partition:
            new_folders = [
                f"{folder_name}/{subdir}"
                for subdir in files.glob_names_descending(
                    self.spark, f"{path}/{self.partition}=*"
                )
            ]
        folders = get_commit_folders(new_folders)
        # A partitioned table keeps an empty placeholder folder only while it has no rows.
        folders = [
            folder
            for folder in folders
            if _parse_partition(folder) or not self.partition
        ] or [folder_name]
        self._commit(
            state["version"],
            folders=folders,
            schema=df.schema.jsonValue(),
            **commit_fields,
        )
        return new_folders or [folder_name]

    def _writer(
        self, df: DataFrame, num_tasks: int | None, in_ranges: bool
    ) -> DataFrameWriter:
        if not self.sorted_by:
            return (
                df.hint("rebalance", self.partition).write
                if self.partition and not in_ranges
                else df.write
            )
        sort_columns = [name for name in (self.partition, *self.sorted_by) if name]
        data_skipping_options = {
            "parquet.page.row.count.limit": ROWS_PER_PAGE,
            f"parquet.bloom.filter.enabled#{self.sorted_by[0]}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.candidates.number": 10,
        }
        if not in_ranges:
            df = (
                df.repartitionByRange(num_tasks, *sort_columns)
                if num_tasks
                else df.repartitionByRange(*sort_columns)
            )
        return df.sortWithinPartitions(*sort_columns).write.options(
            **data_skipping_options
        )

    def _scan(self, state: dict[str, Any], folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        if state.get("key") and TOMBSTONE_COLUMN not in schema.names:
            schema.add(TOMBSTONE_COLUMN, "boolean")
        reader = self.spark.read.schema(schema.add(_WRITE_ID_COLUMN, "string")).option(
            "basePath", self.path
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            schema.names
        )

    def _rows(
        self,
        state: dict[str, Any],
        folders: list[str],
        in_bulk: bool = False,
        **filters: Any,
    ) -> DataFrame:
        """Read `folders`, keeping the latest row per key in a keyed table. Only partitions with upserts need a join."""
        key = state.get("key")
        upserted_partitions = [
            group for group in _group_by_partition(folders) if key and len(group) > 1
        ]
        unchanged_folders = sorted(set(folders).difference(*upserted_partitions))
        dfs = [self._scan(state, unchanged_folders)] if unchanged_folders else []
        dfs += (
            [self._with_upserts(state, upserted_partitions, filters, in_bulk)]
            if upserted_partitions
            else []
        )
        return reduce(DataFrame.union, dfs).drop(_WRITE_ID_COLUMN)

    def _with_upserts(
        self,
        state: dict[str, Any],
        partitions: list[list[str]],
        filters: dict[str, Any],
        in_bulk: bool,
    ) -> DataFrame:
        """Merge on read: drop upserted keys from each partition's base folder, and add the latest delta row per key."""
        key = state["key"]
        delta_folders = [folder for group in partitions for folder in group[1:]]
        base_df = self._scan(state, [group[0] for group in partitions])
        delta_df = _filter_equal_to(self._scan(state, delta_folders), filters)
        row_num = F.row_number().over(
            Window.partitionBy(*key).orderBy(F.desc(_WRITE_ID_COLUMN))
        )
        latest_df = delta_df.withColumn("_age", row_num).filter("_age = 1").drop("_age")
        # Spark propagates partition-pruning filters across plain equality joins, but not null-safe ones.
        has_null_partition = any(
            folder.endswith(_NULL_PARTITION) for folder in delta_folders
        )
        non_null_column = (
            None
            if has_null_partition
            else _parse_partition(delta_folders[0]).partition("=")[0]
        )
        join_conditions = [
            F.expr(
                f"first.{name} {'=' if name == non_null_column else '<=>'} changed.{name}"
            )
            for name in key
        ]
        keys_df = delta_df.select(key)
        passthrough_dfs = []
        if in_bulk and (broadcast_keys_df := try_broadcast(keys_df)) is not None:
            keys_df = broadcast_keys_df
        elif in_bulk:
            bloom_filter = BloomFilter(keys_df)
            base_df, passthrough_dfs = bloom_filter.candidates(base_df), [
                bloom_filter.rest(base_df)
            ]
        unchanged_df = base_df.alias("first").join(
            keys_df.alias("changed"), join_conditions, "left_anti"
        )
        return reduce(DataFrame.union, [unchanged_df, latest_df, *passthrough_dfs])


class Outputs:
    """A job's outputs under one root folder, which defaults to a new folder in shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            folder.rstrip("/") if folder else allocate_folder(spark, "outputs")
        )

    def table(
        self, name: str, partition: str | None = None, sorted_by: Sequence[str] = ()
    ) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.folder}/{name}", partition, sorted_by)

    def report(self, name: str) -> CsvReport:
        return CsvReport(self.spark, f"{self.folder}/reports/{name}")

    def document(self, name: str) -> JsonDocument:
        return JsonDocument(self.spark, f"{self.folder}/reports/{name}")

    def model(self, name: str) -> JsonDocument:
        return JsonDocument(self.spark, f"{self.folder}/models/{name}")

    def missing(self, *paths: str) -> list[str]:
        """Return the `paths` that have no published output."""
        return [
            path
            for path in paths
            if not VersionedOutput(self.spark, f"{self.folder}/{path}").exists()
        ]


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return (
        df.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(TOMBSTONE_COLUMN)
        if TOMBSTONE_COLUMN in df.columns
        else df
    )


def _filter_equal_to(df: DataFrame, filters: dict[str, Any]) -> DataFrame:
    for name, value in filters.items():
        df = df.filter(F.col(name) == F.lit(value))
    return df


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _group_by_partition(folders: list[str]) -> Iterable[list[str]]:
    """Group folders by partition, oldest first within each group."""
    groups = defaultdict(list)
    for folder in sorted(folders):
        groups[_parse_partition(folder)].append(folder)
    return groups.values()
