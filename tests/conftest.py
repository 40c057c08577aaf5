import dataclasses
import os
from pathlib import Path

import pytest

from riskloom.plans import stages
from riskloom.session import build_session
from riskloom.sources.schemas import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables

_STATIC_TABLES = (
    "model_leaves",
    "model_terms",
    "intervention_policies",
    "driver_phrases",
)


def _get_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries each failed task once, to mimic task retries on a cluster."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Dummy secret for the tests. It matches the one in the export's SQL definition.
        "spark.riskloom.export.secret": "demo-secret",
        # This zone has a DST transition on the last day of the test data, which exposes any time zone dependence.
        "spark.sql.session.timeZone": "Europe/Madrid",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and unset them afterwards."""
    overridden_keys = []

    def set_conf(key: str, value) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins so that small data is planned like large data."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def brief_boosting(monkeypatch):
    """Limit boosting to two rounds for pipeline tests that do not depend on model quality."""
    monkeypatch.setitem(
        stages.MODELS,
        "boosted",
        dataclasses.replace(stages.MODELS["boosted"], rounds=2),
    )


@pytest.fixture(scope="session")
def small() -> str:
    """Return the path of the dataset with about 100 users."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Return the path of the dataset with about 1,000 users."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    """Return the path of the dataset with about 10,000 users."""
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def idle(tmp_path_factory) -> str:
    """Write a dataset with accounts and configuration but no activity, and return its path."""
    populated_tables = ("user_accounts", *_STATIC_TABLES)
    tables = {
        name: generate_edge_case_tables()[name] if name in populated_tables else []
        for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("idle"), **tables)
