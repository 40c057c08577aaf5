"""Test that each streaming job matches its reference SQL regardless of micro-batch boundaries and restarts."""

import itertools
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskloom.definitions import render_sql_definition
from riskloom.operators import activity, features, sizing
from riskloom.sources.outputs import Outputs, ParquetTable
from riskloom.streaming import jobs
from riskloom.streaming.sinks import STATE_STORE_SETTINGS
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows, run_reference_sql, to_sorted_tuples
from tests.tables import (
    CUTOFF,
    POLICIES,
    make_accounts,
    append_table_file,
    to_csv_line,
    make_feed_rows,
    make_session,
    write_tables,
)

SOURCE_TABLE_BY_JOB = {
    "stream_feed_upsert": "session_feed",
    "stream_daily_totals": "play_sessions",
    "stream_trailing_activity": "play_sessions",
    "stream_loss_returns": "play_sessions",
    "stream_rule_labels": "play_sessions",
    "stream_alert_state": "score_log",
}


def write_static_tables(data_dir) -> str:
    table_names = ("user_accounts", "audit_profiles", "intervention_policies")
    return write_tables(
        data_dir, **{name: generate_edge_case_tables()[name] for name in table_names}
    )


def fail_once_after_write(write_fn, fail_on_call: int):
    """Wrap a table write method to fail once, after the rows are written but before Spark commits the batch."""
    call_counter = itertools.count(1)

    def write_then_fail(*args, **kwargs):
        write_fn(*args, **kwargs)
        if next(call_counter) == fail_on_call:
            raise RuntimeError("stopped by the test")

    return write_then_fail


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_out_of_order_batches_and_restart_match_reference(
    spark, awkward, tmp_path, monkeypatch, name
):
    job = getattr(jobs, name)
    data_dir = write_static_tables(tmp_path)
    output_dir = str(tmp_path / "out")
    rows = generate_edge_case_tables()[SOURCE_TABLE_BY_JOB[name]]
    rows = Random(5).sample(rows, len(rows))
    append_table_file(tmp_path, SOURCE_TABLE_BY_JOB[name], rows[:6])
    append_table_file(tmp_path, SOURCE_TABLE_BY_JOB[name], rows[6:-9])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(
            ParquetTable, "upsert", fail_once_after_write(ParquetTable.upsert, 2)
        )
        job(spark, data_dir, output_dir, files_per_batch=1)
    append_table_file(tmp_path, SOURCE_TABLE_BY_JOB[name], rows[-9:])
    assert_same_rows(
        job(spark, data_dir, output_dir, files_per_batch=1),
        run_reference_sql(name, awkward),
    )
    assert_same_rows(job(spark, data_dir, output_dir), run_reference_sql(name, awkward))
    assert all(
        spark.conf.get(setting, None) is None for setting in STATE_STORE_SETTINGS
    )


@pytest.mark.parametrize(
    "name", ["stream_trailing_activity", "stream_loss_returns", "stream_rule_labels"]
)
def test_batches_above_broadcast_threshold_match_reference(
    spark, awkward, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    rows = generate_edge_case_tables()["play_sessions"]
    for batch in (rows[12:], rows[:12]):
        append_table_file(tmp_path, "play_sessions", batch)
    result_df = getattr(jobs, name)(
        spark, write_static_tables(tmp_path), files_per_batch=1
    )
    assert_same_rows(result_df, run_reference_sql(name, awkward))


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_empty_source_directory_matches_reference(spark, idle, tmp_path, name):
    (tmp_path / f"{SOURCE_TABLE_BY_JOB[name]}.parquet").mkdir()
    data_dir = write_tables(
        tmp_path,
        user_accounts=generate_edge_case_tables()["user_accounts"],
        intervention_policies=POLICIES,
    )
    assert_same_rows(
        getattr(jobs, name)(spark, data_dir), run_reference_sql(name, idle)
    )


@pytest.mark.parametrize(
    ("name", "history", "most_written"),
    [
        ("stream_daily_totals", "counted_sessions", 2),
        ("stream_loss_returns", "loss_return_history", 3),
        ("stream_trailing_activity", "trailing_activity_history", 8),
        ("stream_rule_labels", "rule_label_history", 3),
    ],
)
def test_late_row_prunes_unaffected_partitions_and_writes_few_rows(
    spark, tmp_path, like_a_cluster, monkeypatch, name, history, most_written
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    user_ids = [f"user {i}" for i in range(40)]
    output_dir = tmp_path / "out"
    data_dir = write_tables(
        tmp_path, user_accounts=make_accounts(*user_ids), audit_profiles=[]
    )
    append_table_file(
        tmp_path,
        "play_sessions",
        [
            make_session(user_id, days_ago, net_loss=20.0)
            for user_id in user_ids
            for days_ago in range(20)
        ],
    )
    getattr(jobs, name)(spark, data_dir, str(output_dir))
    # Corrupt the history partitions far from the late row's date, so the job fails if it reads them.
    for days_ago in range(1, 7):
        (file,) = output_dir.glob(
            f"{history}/*/session_date={CUTOFF.date() - timedelta(days_ago)}/*.parquet"
        )
        file.write_bytes(b"ruined")

    existing_files = set(output_dir.rglob("*.parquet"))
    append_table_file(
        tmp_path, "play_sessions", [make_session(user_ids[0], 15.25, net_loss=1.0)]
    )
    assert_same_rows(
        getattr(jobs, name)(spark, data_dir, str(output_dir)),
        run_reference_sql(name, data_dir),
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(output_dir.rglob("*.parquet")) - existing_files
        )
        <= most_written
    )


def get_incremental_batch_writes(
    spark, job, data_dir: str, output_dir, table_name: str, *readable_patterns: str
) -> list[dict]:
    """Run the job and return the new rows it writes to `table_name`.

    Existing Parquet output files not matching `readable_patterns` are corrupted first, so the job fails if it reads them.
    """
    corrupted_files = set(output_dir.rglob("*.parquet")) - {
        file for pattern in readable_patterns for file in output_dir.rglob(pattern)
    }
    for file in corrupted_files:
        file.write_bytes(b"ruined")
    job(spark, data_dir, str(output_dir))
    new_files = set(output_dir.glob(f"{table_name}/*/*.parquet")) - corrupted_files
    return [
        row for file in new_files for row in pq.ParquetFile(file).read().to_pylist()
    ]


def test_feed_upsert_finds_previous_versions_without_reading_output_tables(
    spark, tmp_path
):
    sessions = [make_session("a", num_bets=1) for _ in range(500)]
    append_table_file(
        tmp_path,
        "session_feed",
        make_feed_rows("newer.csv", 2, list(map(to_csv_line, sessions))),
    )
    jobs.stream_feed_upsert(spark, str(tmp_path), f"{tmp_path}/out")
    append_table_file(
        tmp_path,
        "session_feed",
        make_feed_rows("older.csv", 1, [to_csv_line(sessions[7] | {"num_bets": 2})]),
    )
    (row,) = get_incremental_batch_writes(
        spark, jobs.stream_feed_upsert, str(tmp_path), tmp_path / "out", "feed_sessions"
    )
    assert (row["session_id"], row["num_bets"], row["versions"]) == (
        sessions[7]["session_id"],
        1,
        2,
    )


def test_advancing_windows_reads_only_boundary_partitions(spark, tmp_path):
    user_ids = [f"user {i:02d}" for i in range(50)]
    data_dir = write_tables(tmp_path, user_accounts=make_accounts(*user_ids))
    rows = [
        make_session(user_id, days_ago, 100)
        for user_id in user_ids
        for days_ago in range(10)
    ]
    append_table_file(
        tmp_path, "play_sessions", [*rows, make_session(user_ids[1], 7, 50)]
    )
    jobs.stream_rule_labels(spark, data_dir, f"{tmp_path}/out")
    append_table_file(tmp_path, "play_sessions", [make_session(user_ids[0])])
    boundary_patterns = (
        f"session_date={CUTOFF.date() - timedelta(days_ago)}/*.parquet"
        for days_ago in (0, 7)
    )
    written_rows = get_incremental_batch_writes(
        spark,
        jobs.stream_rule_labels,
        data_dir,
        tmp_path / "out",
        "rule_labels",
        *boundary_patterns,
    )
    assert {row["user_id"]: row["sessions_7d"] for row in written_rows} == {
        user_ids[0]: 8,
        user_ids[1]: 7,
    }


def collect_results_per_batch(
    spark, job, data_dir, batches: list[list[dict]], *columns: str
) -> list[list[tuple]]:
    results = []
    for batch in batches:
        append_table_file(data_dir, "play_sessions", batch)
        results.append(
            to_sorted_tuples(job(spark, str(data_dir), str(data_dir / "out")), *columns)
        )
    return results


def test_late_losses_insert_then_update_loss_return(spark, tmp_path):
    batches = [
        [make_session("a")],
        [make_session("a", 1, net_loss=5.0)],
        [make_session("a", 0.75, net_loss=1.0)],
    ]
    hours_since_loss = collect_results_per_batch(
        spark, jobs.stream_loss_returns, tmp_path, batches, "hours_since_loss"
    )
    assert hours_since_loss == [[], [(24,)], [(6,), (18,)]]


def test_late_win_retracts_window(spark, tmp_path):
    batches = [
        [make_session("a", days_ago, net_loss=20.0) for days_ago in (0, 3, 6)],
        [make_session("a", 6, net_loss=-10.01)],
    ]
    windows = collect_results_per_batch(
        spark, jobs.stream_trailing_activity, tmp_path, batches, "sessions", "net_loss"
    )
    assert windows == [[(3, 60)], []]


def test_windows_advance_for_idle_users(spark, tmp_path):
    write_tables(tmp_path, user_accounts=make_accounts("idle"))
    batches = [
        [make_session("idle", 30, session_duration_min=200)],
        [make_session("other", 1)],
        [make_session("other")],
    ]
    labels = collect_results_per_batch(
        spark,
        jobs.stream_rule_labels,
        tmp_path,
        batches,
        "sessions_7d",
        "sessions_30d",
        "risk_label",
    )
    assert labels == [[(1, 1, "medium")], [(0, 1, "medium")], [(0, 0, "low")]]


def test_restart_picks_up_new_accounts_and_cancelled_limits(spark, tmp_path):
    write_tables(tmp_path, user_accounts=make_accounts("idle"))
    collect_results_per_batch(
        spark, jobs.stream_rule_labels, tmp_path, [[make_session("other")]]
    )
    audit_profiles = make_accounts("idle", cancelled_limit_recently=1)
    write_tables(
        tmp_path,
        user_accounts=make_accounts("idle", "new"),
        audit_profiles=audit_profiles,
    )
    labels = collect_results_per_batch(
        spark,
        jobs.stream_rule_labels,
        tmp_path,
        [[make_session("other")]],
        "user_id",
        "risk_label",
    )
    assert labels == [[("idle", "medium"), ("new", "low")]]


def test_both_rule_label_queries_run_concurrently(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path, user_accounts=make_accounts("a"))
    append_table_file(tmp_path, "play_sessions", [make_session("a", 8)])
    failing_upsert = fail_once_after_write(ParquetTable.upsert, 2)

    def upsert_then_add_source_file(*args, **kwargs):
        failing_upsert(*args, **kwargs)
        append_table_file(tmp_path / "arriving", "play_sessions", [make_session("a")])
        (file,) = tmp_path.glob("arriving/*/*")
        file.rename(tmp_path / "play_sessions.parquet" / file.name)

    monkeypatch.setattr(ParquetTable, "upsert", upsert_then_add_source_file)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        jobs.stream_rule_labels(spark, data_dir, f"{tmp_path}/out", every="1 second")
    labels_df = Outputs(spark, f"{tmp_path}/out").table("rule_labels").read()
    assert to_sorted_tuples(labels_df, "sessions_7d", "sessions_30d") == [(1, 2)]


@pytest.mark.parametrize("users", [400, 1_600])
def test_windows_per_partition_stay_bounded_as_batch_grows(
    spark, tmp_path, monkeypatch, users
):
    rows = [
        make_session(f"U{i}", days_ago, net_loss=20.0)
        for i in range(users)
        for days_ago in range(3)
    ]
    data_dir = write_tables(tmp_path, play_sessions=rows + rows[:50])
    original_upsert = ParquetTable.upsert
    partition_sizes = []

    def spy_upsert(table, windows_df, *args, **kwargs):
        partition_sizes.extend(
            count
            for _, count in windows_df.groupBy(F.spark_partition_id()).count().collect()
        )
        original_upsert(table, windows_df, *args, **kwargs)

    monkeypatch.setattr(sizing, "MAX_TASK_ROWS", 200, raising=False)
    monkeypatch.setattr(ParquetTable, "upsert", spy_upsert)
    assert_same_rows(
        jobs.stream_trailing_activity(spark, data_dir),
        run_reference_sql("stream_trailing_activity", data_dir),
    )
    assert (
        sum(partition_sizes) == users * (activity.WINDOW_DAYS - 2)
        and max(partition_sizes) < 600
    )
