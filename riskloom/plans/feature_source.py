"""Load features from a published table in the data directories, or build them from the raw tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.clock import parse_timestamp
from riskloom.operators.features import build_features_from_state, compute_user_features
from riskloom.plans.ingestion.stores import FeatureStore
from riskloom.sources.deliveries import FEED_DELIVERY
from riskloom.sources.outputs import Outputs, ParquetTable
from riskloom.sources.tables import Inputs, raise_if_inputs_missing


def load_or_build_features(
    inputs: Inputs, build_fn: Callable[..., DataFrame] = compute_user_features
) -> DataFrame:
    """Load the published `features` table if it exists, otherwise build features from the raw tables."""
    if feature_table := inputs.published("features"):
        return read_features(feature_table)
    summaries = inputs.expired_sessions()
    return (
        build_fn(*inputs.raw())
        if summaries is None
        else compute_user_features(*inputs.raw(), summaries=summaries)
    )


def get_required_feature_inputs(inputs: Inputs) -> tuple[str, ...]:
    """Return the names of the input tables required by `load_or_build_features`."""
    return () if inputs.published("features") else ("user_accounts", "play_sessions")


def load_features_before_and_after_feed(
    inputs: Inputs, outputs: Outputs, other_inputs: Sequence[str]
) -> list[DataFrame]:
    """Load the pre-feed and post-feed feature tables, first applying the feed under `outputs` if they are missing.

    Raises a single error listing all missing source tables, including any in `other_inputs`.
    """
    table_names = ("features_before", "features")
    if inputs.missing("session_feed") or not inputs.missing(*table_names):
        tables = [inputs.published(name) for name in table_names]
        raise_if_inputs_missing(
            [name for name, table in zip(table_names, tables) if not table]
            + inputs.missing(*other_inputs)
        )
    else:
        inputs.require("user_accounts", "play_sessions", *other_inputs)
        FeatureStore(inputs, outputs, FEED_DELIVERY).update(inputs["session_feed"])
        tables = map(outputs.table, table_names)
    return list(map(read_features, tables))


def read_features(table: ParquetTable) -> DataFrame:
    """Read a feature table written by either a full build or an incremental refresh."""
    df = table.read()
    return (
        build_features_from_state(df, parse_timestamp(table.notes()["cutoff"]))
        if is_incrementally_refreshed(table)
        else df
    )


def is_incrementally_refreshed(table: ParquetTable) -> bool:
    return "cutoff" in table.notes()
