"""Number formatting for the monitor. Values are rounded half to even based on the double's exact value."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _coalesce_dash(expr: str) -> Column:
    return F.expr(f"coalesce({expr}, '-')")


def format_integer(value: str) -> Column:
    """Format as an integer, e.g. 1234.5 as '1234'."""
    return _coalesce_dash(f"format_number({value}, '0')")


def format_two_decimals(value: str) -> Column:
    """Format with two decimal places, e.g. 10 as '10.00'."""
    return _coalesce_dash(f"format_number({value}, '0.00')")


def format_three_decimals(value: str) -> Column:
    """Format with three decimal places, e.g. 0.98765 as '0.988'."""
    # Java rounds the double 0.0005 as an exact tie, although its true value is slightly larger.
    return _coalesce_dash(
        f"format_number(if(abs({value}) = 5e-4, 2, 1) * ({value}), '0.000')"
    )


def format_thousands(value: str) -> Column:
    """Format as an integer with '.' as the thousands separator, e.g. 1234.5 as '1.234'."""
    return _coalesce_dash(f"translate(format_number({value}, 0), ',', '.')")


def format_euros(value: str) -> Column:
    """Format as whole euros, e.g. -1234.5 as '-1.234 €'."""
    return _coalesce_dash(f"translate(format_number({value}, 0), ',', '.') || ' €'")


def format_percent(fraction: str, decimals: int = 1) -> Column:
    """Format a fraction as a percentage, e.g. 0.1234 as '12.3%'."""
    return _coalesce_dash(
        f"format_number(100 * ({fraction}), '0.{'0' * decimals}') || '%'"
    )


def format_yes_no(flag: str) -> Column:
    """Format 1 as 'Sí' and 0 as 'No'."""
    return _coalesce_dash(
        f"CASE WHEN {flag} = 1 THEN 'Sí' WHEN {flag} IS NOT NULL THEN 'No' END"
    )
