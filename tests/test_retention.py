"""Test that retention deletes expired sessions from the stored table without changing any features."""

import pytest

from riskloom.domain import InputError
from riskloom.plans.ingestion.jobs import (
    enforce_session_retention,
    incremental_feature_refresh,
    upsert_sessions,
)
from riskloom.sources.outputs import Outputs, ParquetTable


def test_rejects_retention_period_shorter_than_feature_lookback(spark, small):
    with pytest.raises(InputError, match="97 days at least"):
        enforce_session_retention(spark, small, retention_days=96)
