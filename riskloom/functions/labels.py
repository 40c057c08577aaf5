"""Conversions between risk labels, class ids and class scores."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.domain import CLASS_SCORE_COLUMNS, LABELS, LABELS_ES


def label_id(label: str) -> Column:
    """Map low, medium and high to class ids 0, 1 and 2. Any other value maps to null."""
    branches = " ".join(
        f"WHEN '{name}' THEN {class_id}" for class_id, name in enumerate(LABELS)
    )
    return F.expr(f"CASE {label} {branches} END")


def label_name(class_id: str) -> Column:
    """Map a class id to its label. This is the inverse of `label_id`."""
    return F.expr(f"get(array{LABELS}, {class_id})")


def label_es(label: str) -> Column:
    """Map a label to the Spanish display name used by the monitor."""
    branches = " ".join(
        f"WHEN '{name}' THEN '{display_name}'"
        for name, display_name in LABELS_ES.items()
    )
    return F.expr(f"CASE {label} {branches} END")


def argmax_label(score_cols: Sequence[str] = CLASS_SCORE_COLUMNS) -> Column:
    """Return the label with the highest score. Ties resolve to the less severe label."""
    branches = " ".join(
        f"WHEN {score_col} THEN '{name}'" for score_col, name in zip(score_cols, LABELS)
    )
    return F.expr(f"CASE greatest({', '.join(score_cols)}) {branches} END")
