"""Session ingestion, raw table validation and data export."""
