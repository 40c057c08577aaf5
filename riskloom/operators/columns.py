"""Column checks for caller-supplied DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from riskloom.domain import InputError


def require_columns(df: DataFrame, columns: Iterable[str], required_by: str) -> None:
    """Raise a single `InputError` listing all of the `columns` that are missing from `df`."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise InputError(f"Columns missing for {required_by}: {', '.join(missing)}")


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the `columns` that exist in `df`, in the requested order."""
    present = set(df.columns)
    return [column for column in columns if column in present]
