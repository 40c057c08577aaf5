import hashlib
import os
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.domain import InputError
from riskloom.operators import sizing
from riskloom.plans.dashboard.jobs import user_case_file
from riskloom.plans.feature_source import read_features
from riskloom.plans.features.jobs import rule_risk_labels
from riskloom.plans.ingestion import jobs
from riskloom.plans.intervention.jobs import refresh_alerts_after_feed
from riskloom.sources.outputs import Outputs
from riskloom.sources.schemas import SESSION_FIELDS
from tests.awkward import generate_edge_case_tables
from tests.compare import (
    assert_same_rows,
    run_reference_sql,
    count_parquet_rows,
    to_sorted_tuples,
    run_sql,
)
from tests.tables import (
    CUTOFF,
    make_accounts,
    append_table_file,
    to_csv_line,
    make_feed_rows,
    frame,
    score,
    make_session,
    write_tables,
)

CSV_HEADER = ",".join(SESSION_FIELDS)


def write_raw_tables(data_dir) -> str:
    table_names = ("user_accounts", "play_sessions", "audit_profiles")
    return write_tables(
        data_dir, **{name: generate_edge_case_tables()[name] for name in table_names}
    )


@pytest.fixture(scope="module")
def full_rebuild(awkward, tmp_path_factory):
    """Return the expected refresh output, computed with the reference SQL before and after merging the full feed."""

    def compute_reference_features(sessions):
        data_dir = write_raw_tables(tmp_path_factory.mktemp("rebuild"))
        pq.write_table(sessions, f"{data_dir}/play_sessions.parquet")
        cutoffs = run_reference_sql("user_recency", data_dir).select(
            ["user_id", "cutoff"]
        )
        return (
            run_reference_sql("build_user_features", data_dir)
            .join(cutoffs, "user_id")
            .sort_by("user_id")
        )

    previous_labels = compute_reference_features(
        run_sql("SELECT DISTINCT * FROM play_sessions", awkward)
    )["risk_label"]
    expected = compute_reference_features(run_reference_sql("upsert_sessions", awkward))
    label_changed = [
        int(old != new) for old, new in zip(previous_labels, expected["risk_label"])
    ]
    assert any(label_changed)
    expected = expected.append_column("previous_risk_label", previous_labels)
    return expected.append_column("label_changed", pa.array(label_changed, pa.int32()))


def test_ingestion_stores_each_line_exactly_once_across_runs(spark, tmp_path):
    lines = generate_edge_case_tables()["session_feed"]
    output_dir = str(tmp_path / "out")
    for batch in (lines[:100], lines[100:], []):
        append_table_file(tmp_path, "session_feed", batch)
        typed_df = jobs.ingest_session_files(spark, str(tmp_path), output_dir)
    assert_same_rows(typed_df, run_reference_sql("ingest_session_files", str(tmp_path)))
    valid_count, header_count, invalid_count = (
        Outputs(spark, output_dir).table("file_counts").read().groupBy().sum().first()
    )
    assert (valid_count, header_count, valid_count + header_count + invalid_count) == (
        typed_df.count(),
        6,
        len(lines),
    )
    assert (
        Outputs(spark, output_dir).table("quarantine").read().count() == invalid_count
    )


def test_ingestion_ignores_mtime_change_and_replaces_rows_of_modified_file(
    spark, tmp_path
):
    outputs, (line_a, line_b, line_c, line_d) = Outputs(spark, f"{tmp_path}/out"), (
        to_csv_line(make_session(user)) for user in "abcd"
    )
    (landing_dir := tmp_path / "drop").mkdir()

    def ingest_and_collect() -> list[list[tuple]]:
        jobs.ingest_session_files(spark, "nowhere", outputs.folder, str(landing_dir))
        return [
            to_sorted_tuples(
                outputs.table("typed_sessions").read(),
                "user_id",
                "line_id",
                "received_at",
            ),
            to_sorted_tuples(outputs.table("quarantine").read(), "line"),
            to_sorted_tuples(
                outputs.table("file_counts").read(), "good_lines", "bad_lines"
            ),
        ]

    # The malformed lines are synthetic test data.
    (landing_dir / "site.csv").write_text("\n".join([line_a, "broken b", line_c]))
    first_run = ingest_and_collect()
    os.utime(landing_dir / "site.csv", (2e9, 2e9))
    (landing_dir / "another.csv").write_text(line_d)
    second_run = ingest_and_collect()
    assert second_run[0][:2] == first_run[0] and second_run[1:] == [
        [("broken b",)],
        [(1, 0), (2, 1)],
    ]

    (landing_dir / "site.csv").write_text("\n".join(["broken a", line_b]))
    typed_rows, *other_tables = ingest_and_collect()
    assert (
        typed_rows[0][:2] == ("b", first_run[0][0][1] + 1)
        and typed_rows[1:] == second_run[0][2:]
    )
    assert other_tables == [[("broken a",)], [(1, 0), (1, 1)]]


def test_upsert_is_idempotent(spark, awkward, tmp_path):
    first_df, second_df = (
        jobs.upsert_sessions(spark, awkward, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_df.drop("merge_action"), first_df.drop("merge_action"))
    assert to_sorted_tuples(second_df.select("merge_action").distinct()) == [
        ("kept",),
        ("unchanged",),
    ]


def test_upserted_partitions_are_rewritten_only_by_compaction(
    spark, tmp_path, like_a_cluster, monkeypatch, capsys
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    sessions = [
        *(make_session("a", days) for days in (0, 1, 2, 200)),
        make_session("a", session_start=None),
    ]
    data_dir = write_tables(
        tmp_path,
        user_accounts=make_accounts("a"),
        play_sessions=sessions,
        session_feed=[],
    )
    output_dir = str(tmp_path / "out")
    before_df = jobs.upsert_sessions(spark, data_dir, output_dir)
    updates = [row | {"session_start": CUTOFF} for row in (sessions[2], sessions[4])]
    write_tables(
        tmp_path,
        session_feed=make_feed_rows("f.csv", 1, list(map(to_csv_line, updates))),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("riskloom.sources.files.write_new_text", lambda *_: 1 / 0)
        jobs.upsert_sessions(spark, data_dir, output_dir)
    assert_same_rows(
        Outputs(spark, output_dir)
        .table("play_sessions")
        .read()
        .select(before_df.columns),
        before_df,
    )

    after_df = jobs.upsert_sessions(spark, data_dir, output_dir)
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())
    assert [
        (CUTOFF - start).days
        for (start,) in to_sorted_tuples(after_df, "session_start")
    ] == [200, 1, 0, 0, 0]
    rule_risk_labels(spark, f"{output_dir},{data_dir}").explain("formatted")
    assert "PartitionFilters: [isnotnull(session_date" in capsys.readouterr().out

    compacted_df = jobs.upsert_sessions(
        spark, write_tables(tmp_path, session_feed=[]), output_dir, compact=True
    )
    assert_same_rows(compacted_df, after_df)
    unchanged_partitions = {
        Path(file).parent.name
        for file in set(before_df.inputFiles()) & set(compacted_df.inputFiles())
    }
    assert unchanged_partitions == {
        f"session_date={row['session_start'].date()}"
        for row in (sessions[1], sessions[3])
    }
    compacted_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_upsert_has_low_write_amplification(spark, medium, tmp_path):
    merged_df = jobs.upsert_sessions(spark, medium, str(tmp_path))
    base_count, delta_count = (
        count_parquet_rows(write_dir)
        for write_dir in sorted(tmp_path.glob("play_sessions/write_id=*"))
    )
    feed_count = merged_df.filter("merge_action != 'kept'").count()
    assert feed_count <= delta_count <= 1.1 * feed_count < 0.1 * base_count


def test_upsert_detects_value_shifted_to_adjacent_column(spark, tmp_path):
    session = make_session("a", amount_wagered=5.0)
    lines = make_feed_rows(
        "f.csv", 1, [to_csv_line(session | {"amount_wagered": None, "amount_won": 5.0})]
    )
    data_dir = write_tables(tmp_path, play_sessions=[session], session_feed=lines)
    assert to_sorted_tuples(
        jobs.upsert_sessions(spark, data_dir), "amount_wagered", "merge_action"
    ) == [(None, "updated")]


@pytest.mark.parametrize(
    "division", ["at once", "newest first", "interleaved and too large to broadcast"]
)
def test_incremental_refresh_matches_full_rebuild(
    spark, tmp_path, full_rebuild, monkeypatch, division
):
    lines = generate_edge_case_tables()["session_feed"]
    batches = {"at once": [lines, []], "newest first": [lines[250:], lines[:250]]}.get(
        division
    )
    if batches is None:
        batches = [lines[::2], lines[1::2]]
        monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    data_dir = write_raw_tables(tmp_path)
    for batch in batches:
        append_table_file(tmp_path, "session_feed", batch)
        refreshed_df = jobs.incremental_feature_refresh(
            spark, data_dir, str(tmp_path / "out")
        )
    assert_same_rows(refreshed_df, full_rebuild.select(refreshed_df.columns))
    stored_df = read_features(Outputs(spark, str(tmp_path / "out")).table("features"))
    assert_same_rows(stored_df, full_rebuild.select(stored_df.columns))


def test_corrections_reassign_sessions_and_move_cutoff_earlier(spark, tmp_path):
    latest_session = make_session("a")
    misattributed_session = make_session("b", 4)
    corrections = [
        latest_session | {"session_start": CUTOFF - timedelta(days=2)},
        misattributed_session | {"user_id": "c"},
    ]
    data_dir = write_tables(
        tmp_path,
        user_accounts=make_accounts(*"abcde"),
        play_sessions=[
            latest_session,
            misattributed_session,
            make_session("d", 8),
            make_session("e", 20),
        ],
        session_feed=make_feed_rows("f.csv", 1, list(map(to_csv_line, corrections))),
    )
    refreshed_df = jobs.incremental_feature_refresh(spark, data_dir)
    expected = [("a", 1, 0), ("b", 0, 999), ("c", 1, 2), ("d", 1, 6), ("e", 0, 18)]
    assert (
        to_sorted_tuples(
            refreshed_df, "user_id", "sessions_7d", "days_since_last_session"
        )
        == expected
    )


def test_refresh_applies_account_changes_without_new_feed_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        user_accounts=make_accounts("stays", "leaves"),
        play_sessions=[],
        session_feed=[],
    )
    jobs.incremental_feature_refresh(spark, data_dir, str(tmp_path / "out"))
    audit = make_accounts("stays", cancelled_limit_recently=1)
    write_tables(
        tmp_path, user_accounts=make_accounts("stays", "joins"), audit_profiles=audit
    )
    refreshed_df = jobs.incremental_feature_refresh(
        spark, data_dir, str(tmp_path / "out")
    )
    expected = [("joins", "low", None), ("stays", "medium", "low")]
    assert (
        to_sorted_tuples(refreshed_df, "user_id", "risk_label", "previous_risk_label")
        == expected
    )


def test_line_corrected_in_place_is_reingested(spark, tmp_path):
    session = make_session("a", num_bets=1)
    (feed_row,) = make_feed_rows("f.csv", 1, [to_csv_line(session)])
    for line in (feed_row["line"], to_csv_line(session | {"num_bets": 2})):
        data_dir = write_tables(tmp_path, session_feed=[feed_row | {"line": line}])
        typed_df = jobs.ingest_session_files(spark, data_dir, str(tmp_path / "out"))
    assert to_sorted_tuples(typed_df, "num_bets") == [(2,)]


def test_upsert_picks_latest_file_by_subsecond_mtime(spark, tmp_path):
    session = make_session("a", num_bets=1)
    (tmp_path / "drop").mkdir()
    for offset, lines in {
        0.1: [CSV_HEADER, CSV_HEADER, to_csv_line(session)],
        0.4: [to_csv_line(session | {"num_bets": 2})],
    }.items():
        csv_path = tmp_path / "drop" / f"{offset}.csv"
        csv_path.write_text("\n".join(lines))
        os.utime(csv_path, (1.7e9 + offset,) * 2)
    merged_df = jobs.upsert_sessions(
        spark,
        write_tables(tmp_path, play_sessions=[]),
        csv_folder=str(tmp_path / "drop"),
    )
    assert to_sorted_tuples(merged_df, "num_bets") == [(2,)]


def test_export_rejects_empty_secret(spark, small, configure):
    configure(jobs.EXPORT_SECRET_SETTING, "")
    with pytest.raises(InputError, match="secret is empty"):
        jobs.pseudonymised_export(spark, small)


def test_export_hashes_ids_with_secret_and_drops_old_dates(spark, tmp_path):
    # Dummy secret, used only in this test.
    secret = "only-for-this-test"
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(tmp_path, user_accounts=make_accounts("a"))
    for days_ago in (100, 0):
        append_table_file(tmp_path, "play_sessions", [make_session("a", days_ago)])
        jobs.pseudonymised_export(spark, data_dir, output_dir, secret=secret)
    export_table = Outputs(spark, output_dir).table("validation_export")
    expected_key = hashlib.sha256(f"{secret}:a".encode()).hexdigest()
    assert to_sorted_tuples(export_table.read(), "user_key", "session_date") == [
        (expected_key, CUTOFF.date())
    ]
    assert (
        not {"user_id", "session_id"} & set(export_table.read().columns)
        and len(export_table.superseded()) == 1
    )
