"""Domain constants and exceptions shared by all jobs."""

# Risk labels from least to most severe. A label's index is its class id.
LABELS = ("low", "medium", "high")
HIGH_CLASS_ID = LABELS.index("high")

# Display labels for the Spanish-language monitor.
LABELS_ES = {"low": "Bajo", "medium": "Medio", "high": "Alto"}

CLASS_SCORE_COLUMNS = tuple(f"risk_score_{label}" for label in LABELS)

# Canonical names of the sales channels and gaming products.
CHANNELS = ("online", "retail")
PRODUCTS = ("sports", "casino", "bingo", "slots", "poker")

SEED = 42


class InputError(ValueError):
    """Raised when an input is missing or invalid. The message lists every problem found."""
