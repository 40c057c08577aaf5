"""Monitoring of drift, alert volumes and review team workload."""
