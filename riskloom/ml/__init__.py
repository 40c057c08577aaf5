"""Model training, scoring and explanation. Rows stay on the executors; only parameters are collected."""
