"""Helpers for embedding fitted values and small lookup lists in a query plan as literals."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a typed array, map or struct. It is sent as a single JSON string and constant-folded before execution."""
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def string_literal_sql(value: str) -> str:
    """Return a SQL string literal, hex-encoded so that it does not depend on the parser's escaping rules."""
    return f"string(X'{value.encode().hex()}')"
