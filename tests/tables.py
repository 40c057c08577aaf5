"""Helpers for building small input tables. Rows are dicts, and omitted columns default to null."""

import itertools
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.schemas import SCHEMAS, SESSION_FIELDS, to_ddl

CUTOFF = datetime(2026, 3, 29, 12, 30)
LAST_RUN_DATE = date(2026, 3, 30)

_SPLIT_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "goes_left": pa.bool_(),
        "share": pa.float64(),
    }
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    SCHEMAS["model_leaves"]["splits"]: pa.list_(_SPLIT_TYPE),
}

POLICIES = [
    dict(zip(SCHEMAS["intervention_policies"], row))
    for row in [
        ("low", "none", "leave", "Leave be", " nothing to do ", 0, 0, 0),
        (
            "medium",
            "watch",
            "nudge",
            "Nudge, then watch",
            'Send the "pause?" card,\nthen wait',
            0,
            1,
            1,
        ),
        ("high", "review", "refer", "Refer – now", "C:\\cases, día 1 €", 1, 1, 1),
        ("anomaly", "oddity", "check", "Check", "", 1, 0, 1),
    ]
]

_id_counter = itertools.count(1)


def table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in SCHEMAS[name].items()
            }
        ),
    )


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(table(name, rows), to_ddl(SCHEMAS[name]))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table stored as a directory."""
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table(name, rows),
        data_dir / f"{name}.parquet" / f"part-{next(_id_counter):06d}.parquet",
    )


def make_accounts(*user_ids: str, **overrides) -> list[dict]:
    return [{"user_id": user_id, **overrides} for user_id in user_ids]


def make_session(
    user_id: str | None, days_ago: float = 0, seconds_ago: int = 0, **overrides
) -> dict:
    """Build a session row that starts the given number of days and seconds before `CUTOFF`."""
    start = CUTOFF - timedelta(days=days_ago, seconds=seconds_ago)
    timestamps = {"session_start": start, "received_at": start}
    return {
        "session_id": f"S{next(_id_counter)}",
        "user_id": user_id,
        **timestamps,
        **overrides,
    }


def score(user_id: str, level: str, weeks_ago: int = 0, **overrides) -> dict:
    """Build a score row for the live model in which `level` has the highest risk score."""
    scores = {
        f"risk_score_{label}": 0.8 if label == level else 0.1
        for label in ("low", "medium", "high")
    }
    run_date = LAST_RUN_DATE - timedelta(weeks=weeks_ago)
    return {
        "user_id": user_id,
        "run_date": run_date,
        "model": "boosted",
        **scores,
        **overrides,
    }


def to_csv_line(row: dict) -> str:
    """Serialise a session row as a raw CSV line, as a source site would send it."""
    return ",".join(
        "" if row.get(name) is None else str(row[name]) for name in SESSION_FIELDS
    )


def make_feed_rows(
    file_name: str, days_after_cutoff: int, lines: list[str | None]
) -> list[dict]:
    """Build the session feed rows for one file received the given number of days after `CUTOFF`."""
    received_at = CUTOFF + timedelta(days=days_after_cutoff)
    return [
        {
            "line_id": next(_id_counter),
            "file_name": file_name,
            "received_at": received_at,
            "line": line,
        }
        for line in lines
    ]
