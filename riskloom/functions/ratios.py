"""Ratios that remain well defined for empty groups and short histories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Change ratios add EPSILON to the denominator and are capped at MAX_RATIO.
EPSILON = 1e-6
MAX_RATIO = 10.0

# Lower bound on a bin's share in the population stability index (PSI).
PSI_FLOOR = 1e-4


def share(numerator: str, denominator: str) -> Column:
    """Return `numerator / denominator`, or 0 when `denominator` is 0."""
    return F.expr(f"coalesce(try_divide(double({numerator}), {denominator}), 0D)")


def change_ratio(recent: str, baseline: str) -> Column:
    """Return the ratio of `recent` to `baseline`, clamped to [0, MAX_RATIO]. Activity with no history hits the cap."""
    ratio = f"coalesce(try_divide({recent}, ({baseline}) + {EPSILON}D), 0D)"
    return F.expr(f"least(greatest(0D, {ratio}), {MAX_RATIO}D)")


def psi_term(baseline_share: str, current_share: str) -> Column:
    """Return one bin's contribution to the population stability index."""
    baseline, current = (
        f"greatest({value}, {PSI_FLOOR}D)" for value in (baseline_share, current_share)
    )
    return F.expr(f"({current} - {baseline}) * ln({current} / {baseline})")
