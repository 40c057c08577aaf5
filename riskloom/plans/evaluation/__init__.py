"""Performance, calibration and fairness evaluation of the logged models."""
