"""Monetary arithmetic. Amounts are summed as integer cents so that totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: str) -> Column:
    """Convert an amount with at most two decimal places to integer cents."""
    return F.expr(f"bigint(rint(({amount}) * 100))")


def from_cents(cents: str) -> Column:
    """Convert cents to an amount, treating null as 0."""
    return F.expr(f"coalesce({cents}, 0) / 100D")


def money_sum(amount: str) -> Column:
    """Return the exact sum of an amount, ignoring nulls, or 0 if there are no values."""
    return from_cents(f"sum(bigint(rint(({amount}) * 100)))")
