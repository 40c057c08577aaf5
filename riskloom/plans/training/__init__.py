"""Feature preprocessing and model training."""
