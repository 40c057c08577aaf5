"""Jobs for session ingestion, raw table validation and data export."""

import logging
import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.domain import InputError
from riskloom.operators import features, feed, privacy, quality, retention
from riskloom.operators.windows import MEASURES
from riskloom.plans.ingestion.stores import (
    FeatureStore,
    expire_sessions,
    merge_sessions,
    session_table,
)
from riskloom.session import run_concurrently
from riskloom.sources.deliveries import (
    FEED_DELIVERY,
    FILE_DELIVERY,
    DeliveryLedger,
    read_delivered_lines,
    unread_files,
)
from riskloom.sources.outputs import Outputs
from riskloom.sources.tables import Inputs, read_session_summaries
from riskloom.workspace import checkpoint

log = logging.getLogger(__name__)

EXPORT_SECRET_SETTING = "spark.riskloom.export.secret"
EXPORT_SECRET_ENV_VAR = "RISKLOOM_EXPORT_SECRET"


def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the three raw table schemas, then count violations of each value and referential integrity rule."""
    inputs = Inputs(spark, data_dir)
    inputs.validate("user_accounts", "play_sessions", "audit_profiles")
    report = checkpoint(
        quality.count_rule_violations(*inputs.raw()).orderBy("table_name", "rule")
    )
    Outputs(spark, output_dir).report("data_quality").write(report)
    return report


def session_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose reported night flag, winnings, average bet or loss is inconsistent with other columns."""
    return quality.find_inconsistent_sessions(Inputs(spark, data_dir)["play_sessions"])


def profile_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise session behaviour per audited profile to check that the profiles differ as expected."""
    summary = checkpoint(
        quality.summarise_behaviour_by_profile(*Inputs(spark, data_dir).raw())
    )
    Outputs(spark, output_dir).report("profile_summary").write(summary, decimals=3)
    return summary


def ingest_session_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Parse valid feed lines, quarantine invalid ones, count both per file, and return the typed session table.

    If `csv_folder` is given, lines are read from the new and modified CSV files in that directory. Deliveries that were
    already ingested are skipped, and a redelivery with different content replaces all of its previous rows.
    """
    outputs = Outputs(spark, output_dir)
    transforms = {
        "typed_sessions": feed.good_rows,
        "quarantine": feed.bad_lines,
        "file_counts": feed.line_counts,
    }
    tables = {name: outputs.table(name) for name in transforms}
    ledger = DeliveryLedger(
        outputs.table("ingested_deliveries"), tables, _get_delivery_columns(csv_folder)
    )
    with _read_feed_lines(data_dir, csv_folder, outputs, "ingestion") as incoming_lines:
        if (pending_lines := ledger.pending(incoming_lines)) is not None:
            if (corrected_deliveries := ledger.corrected(pending_lines)) is not None:
                run_concurrently(
                    spark,
                    *(
                        partial(table.delete, corrected_deliveries)
                        for table in tables.values()
                    ),
                )
            run_concurrently(
                spark,
                *(
                    partial(tables[name].append, transform(pending_lines))
                    for name, transform in transforms.items()
                ),
            )
            ledger.record(pending_lines)
    return tables["typed_sessions"].read()


def upsert_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert new, late-arriving and corrected sessions into the stored session table, and return that table.

    The first run initialises the table from `play_sessions`, keeping that name so other jobs can use it as an input.
    The table is partitioned by date and sorted by user, and each upsert writes only the sessions present in the feed.
    These are merged on read until their partition is compacted. Compaction runs when a partition accumulates too many
    directories, or immediately if `compact` is set, which is worthwhile before jobs that scan the table repeatedly.
    """
    outputs = Outputs(spark, output_dir)
    target_table = session_table(outputs)
    with _read_feed_lines(data_dir, csv_folder, outputs, "merge") as lines:
        if not target_table.exists():
            target_table.replace(
                feed.as_stored(Inputs(spark, data_dir)["play_sessions"].distinct())
            )
        merge_sessions(target_table, feed.good_rows(lines))
    if compact:
        target_table.compact()
    return target_table.read().drop("line_id", "session_date")


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
    retention_days: int | None = None,
) -> DataFrame:
    """Apply new deliveries to the stored sessions and features, and return users whose initial label has changed.

    Features are recomputed from stored daily aggregates and written only for users whose account or sessions changed,
    or who have a session that crossed a sliding window boundary. The result matches a full rebuild regardless of how
    the feed is batched or ordered. Downstream jobs can read the features from `output_dir`.

    If `retention_days` is given, this job's copy of the sessions and their daily aggregates expire as in
    `enforce_session_retention`, without affecting the features. Expired sessions can no longer be corrected: a line
    with an expired date is ignored, and a line that moves one to a retained date is treated as a new session. The
    `refresh_retention` report lists the directories that are due for deletion.
    """
    outputs = Outputs(spark, output_dir)
    store = FeatureStore(
        Inputs(spark, data_dir), outputs, _get_delivery_columns(csv_folder)
    )
    with _read_feed_lines(data_dir, csv_folder, outputs, "refresh") as lines:
        store.update(lines, retention_days)
    if retention_days is not None:
        report = {
            "kept_from": store.kept_from(),
            "due_for_deletion": store.superseded(),
        }
        outputs.document("refresh_retention").write(report)
    return store.label_changes()


def enforce_session_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_days: int = retention.SHORTEST_PERIOD,
) -> DataFrame:
    """Remove expired sessions from the stored session table and roll them up into one summary per user.

    A session expires when its date is more than `retention_days` before the latest session start date. The target is
    the table that `upsert_sessions` maintains under `output_dir`. If it does not exist, it is created from
    `play_sessions` with retention applied on write. Jobs that read sessions from that directory also load the summaries
    and produce the same features as before. The result contains the features that depend on data older than the
    retention period, along with per-user row counts.

    The `session_retention` report counts all rows, including those with no matching account. It also lists superseded
    directories that are due for deletion: like all jobs, this one does not delete files from previous runs.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    accounts = inputs["user_accounts"]
    target_table = session_table(outputs)
    current_sessions = (
        target_table.read()
        if target_table.exists()
        else feed.as_stored(inputs["play_sessions"])
    )
    expire_sessions(outputs, current_sessions, retention_days)

    retained_sessions = target_table.read()
    summaries = read_session_summaries(target_table)
    counts = checkpoint(retention.rows_per_user(retained_sessions, summaries))
    orphan_counts = counts.join(accounts, "user_id", "left_anti")
    sum_exprs = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("removed_sessions", "kept_sessions")
    ]
    superseded_dirs = (
        target_table.superseded() + outputs.table("session_summaries").superseded()
    )
    outputs.document("session_retention").write(
        {
            "kept_from": target_table.notes()["kept_from"],
            **counts.selectExpr(sum_exprs).first().asDict(),
            "without_account": orphan_counts.selectExpr(sum_exprs).first().asDict(),
            "due_for_deletion": superseded_dirs,
        }
    )
    if superseded_dirs:
        log.warning(
            "%d folders of earlier runs are due for deletion; see the report session_retention",
            len(superseded_dirs),
        )

    user_features = features.compute_user_features(
        accounts,
        retained_sessions,
        inputs.optional("audit_profiles"),
        summaries=summaries,
    )
    history_columns = (f"{measure}_hist_before_7d" for measure in MEASURES)
    derived_columns = (
        "days_since_last_session",
        "stake_increase_ratio",
        "cooling_off_used",
        "risk_label",
    )
    return (
        user_features.join(counts, "user_id", "left")
        .select(*counts.columns, *history_columns, *derived_columns)
        .fillna(0)
    )


def pseudonymised_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_days: int = 97,
    secret: str | None = None,
) -> DataFrame:
    """Export recent sessions for external validation, with pseudonymised IDs and a reduced set of columns.

    Each run writes a full export to a new directory, excluding dates outside the retention period. The
    `validation_export` report lists that directory as the one to share, and previous exports as due for deletion.
    The secret is resolved from the `secret` argument, the `spark.riskloom.export.secret` setting or the
    RISKLOOM_EXPORT_SECRET environment variable, in that order.
    """
    if secret is None:
        secret = spark.conf.get(
            EXPORT_SECRET_SETTING, os.environ.get(EXPORT_SECRET_ENV_VAR)
        )
    if not secret:
        raise InputError(
            "The export secret is empty or not given: anyone could recompute the pseudonyms"
        )
    accounts, sessions, _ = Inputs(spark, data_dir).raw()
    outputs = Outputs(spark, output_dir)
    export_table = outputs.table("validation_export")
    exported_sessions = export_table.replace(
        privacy.pseudonymise_sessions(sessions, accounts, secret, retention_days)
    )
    superseded_dirs = export_table.superseded()
    outputs.document("validation_export").write(
        {"hand_over": export_table.folder(), "due_for_deletion": superseded_dirs}
    )
    log.info("The export to hand over is %s", export_table.folder())
    if superseded_dirs:
        log.warning(
            "Earlier exports hold dates past retention and are due for deletion: %s",
            ", ".join(superseded_dirs),
        )
    return exported_sessions


@contextmanager
def _read_feed_lines(
    data_dir: str, csv_folder: str | None, outputs: Outputs, reader: str
) -> Iterator[DataFrame]:
    """Yield the feed, or lines from CSV files new to `reader`. Files are marked as read only if the block succeeds."""
    if not csv_folder:
        yield Inputs(outputs.spark, data_dir)["session_feed"]
        return
    processed_files_table = outputs.table(f"files_read/{reader}")
    pending_files = unread_files(outputs.spark, csv_folder, processed_files_table)
    yield read_delivered_lines(pending_files, outputs.table("delivered_files"))
    processed_files_table.upsert(pending_files, ["path"])


def _get_delivery_columns(csv_folder: str | None) -> tuple[str, ...]:
    return FILE_DELIVERY if csv_folder else FEED_DELIVERY
