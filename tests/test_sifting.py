"""Test that joins on key sets too large to broadcast drop no rows and avoid shuffling most of the table."""

from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest

from riskloom.operators import sifting, sizing
from riskloom.plans.feature_source import read_features
from riskloom.plans.features.jobs import build_user_features
from riskloom.plans.ingestion.jobs import incremental_feature_refresh
from riskloom.sources.outputs import TOMBSTONE_COLUMN, Outputs, ParquetTable
from riskloom.sources.tables import Inputs
from tests.compare import get_shuffle_bytes_written, to_sorted_tuples
from tests.tables import (
    make_accounts,
    to_csv_line,
    make_feed_rows,
    make_session,
    write_tables,
)


@pytest.mark.parametrize(
    ("words", "strangers"), [(sifting.MAX_WORDS, 400), (1, 19_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, strangers
):
    monkeypatch.setattr(sifting, "MAX_WORDS", words)
    df = spark.range(20_000).selectExpr(
        "id", "nullif(id, 0) AS number", "nullif(string(id % 3), '0') AS text"
    )
    bloom_filter = sifting.BloomFilter(df.filter("id < 1000").select("number", "text"))
    candidates = to_sorted_tuples(bloom_filter.candidates(df), "id")
    rejected = to_sorted_tuples(bloom_filter.rest(df), "id")
    assert (
        candidates[:1_000] == [(i,) for i in range(1_000)]
        and len(candidates) <= 1_000 + strangers
    )
    assert sorted(candidates + rejected) == [(i,) for i in range(20_000)]


@pytest.mark.parametrize("broadcast_rows", [0, sizing.MAX_BROADCAST_ROWS])
def test_bulk_read_applies_upserts_and_tombstones(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", broadcast_rows)
    table = ParquetTable(spark, str(tmp_path), "day")
    schema = "day date, user_id string, value int"
    changed_day = date(2026, 1, 1)
    unchanged_day = date(2026, 1, 2)
    base_rows = [
        (changed_day, "a", 1),
        (changed_day, "b", 2),
        (changed_day, None, 3),
        (None, "a", 4),
        (unchanged_day, "a", 5),
    ]
    changes = [
        (changed_day, "b", None, True),
        (changed_day, None, 6, None),
        (None, "a", 7, None),
        (changed_day, "c", 8, None),
    ]
    table.replace(spark.createDataFrame(base_rows, schema))
    table.upsert(
        spark.createDataFrame(changes, f"{schema}, {TOMBSTONE_COLUMN} boolean"),
        ["day", "user_id"],
    )
    assert to_sorted_tuples(table.read_in_bulk(), "value") == [
        (1,),
        (5,),
        (6,),
        (7,),
        (8,),
    ]


def test_refresh_shuffle_volume_is_bounded(spark, tmp_path, monkeypatch, configure):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(1)
    user_ids = [f"U{i}" for i in range(500)]
    sessions = [
        make_session(rng.choice(user_ids), rng.randrange(20), i, net_loss=1.0)
        for i in range(20_000)
    ]
    lines = make_feed_rows(
        "f.csv", 1, [to_csv_line(row | {"net_loss": 2.0}) for row in sessions[:200]]
    )
    sessions_with_duplicates = sessions + sessions[:50]
    data_dir = write_tables(
        tmp_path,
        user_accounts=make_accounts(*user_ids),
        play_sessions=sessions_with_duplicates,
        session_feed=lines,
    )

    initial_bytes = get_shuffle_bytes_written(spark)
    Inputs(spark, data_dir)["play_sessions"].repartition("session_id").write.format(
        "noop"
    ).mode("append").save()
    full_shuffle_bytes = get_shuffle_bytes_written(spark) - initial_bytes
    session_counts = to_sorted_tuples(
        incremental_feature_refresh(spark, data_dir), "sessions_30d"
    )
    assert sum(count for (count,) in session_counts) == len(sessions)
    assert (
        get_shuffle_bytes_written(spark) - initial_bytes - full_shuffle_bytes
    ) / full_shuffle_bytes < 3.5


def test_refresh_bounds_initial_load_tasks_and_corrects_day_split_across_tasks(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(sizing, "MAX_TASK_ROWS", 20)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    sessions = [
        make_session(user, 1, second, net_loss=1.0)
        for user in "ab"
        for second in range(40)
    ]
    corrected_session = sessions[0] | {"net_loss": 5.0}
    users = make_accounts("a", "b")
    lines = make_feed_rows("f.csv", 1, [to_csv_line(corrected_session)])
    data_dir = write_tables(
        tmp_path / "data",
        user_accounts=users,
        play_sessions=sessions * 2,
        session_feed=lines,
    )
    merged_dir = write_tables(
        tmp_path / "merged",
        user_accounts=users,
        play_sessions=[corrected_session, *sessions[1:]],
    )

    outputs = Outputs(spark, str(tmp_path / "store"))
    refreshed_df = incremental_feature_refresh(spark, data_dir, outputs.folder)
    assert to_sorted_tuples(refreshed_df, "user_id", "sessions_7d", "net_loss_7d") == [
        ("a", 40, 44.0),
        ("b", 40, 40.0),
    ]
    assert to_sorted_tuples(
        read_features(outputs.table("features"))
    ) == to_sorted_tuples(build_user_features(spark, merged_dir))
    session_files = (tmp_path / "store/refresh/sessions").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in session_files) <= 20
