from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom import workspace
from riskloom.domain import InputError
from riskloom.plans.features.jobs import rule_risk_labels
from riskloom.sources import outputs
from riskloom.sources.outputs import (
    CSV_WRITE_OPTIONS,
    JsonDocument,
    CsvReport,
    ParquetTable,
)
from riskloom.sources.tables import Inputs
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.tables import POLICIES, make_accounts, frame, make_session, write_tables


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "id string, value int")


def test_csv_inputs_match_parquet_inputs(spark, awkward, tmp_path):
    for name in (
        "user_accounts",
        "play_sessions",
        "alert_reviews",
        "intervention_policies",
    ):
        parquet_df = Inputs(spark, awkward)[name]
        writer = parquet_df.write.options(
            **CSV_WRITE_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss"
        )
        writer.csv(f"{tmp_path}/{name}.csv")
        assert_same_rows(Inputs(spark, str(tmp_path))[name], parquet_df)


def test_csv_columns_are_resolved_by_name_and_received_at_is_optional(
    spark, awkward, tmp_path
):
    sessions_df = Inputs(spark, awkward)["play_sessions"].drop("received_at")
    reordered_df = sessions_df.select(
        *reversed(sessions_df.columns), F.lit("x").alias("site note")
    )
    reordered_df.write.options(**CSV_WRITE_OPTIONS).csv(f"{tmp_path}/play_sessions.csv")
    data_dir = f"{tmp_path},{awkward}"
    Inputs(spark, data_dir).validate("play_sessions")
    assert_same_rows(
        rule_risk_labels(spark, data_dir), rule_risk_labels(spark, awkward)
    )


@pytest.fixture(scope="module")
def partitioned(spark, awkward, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("partitioned")
    sessions_df = Inputs(spark, awkward)["play_sessions"].selectExpr(
        "*", "date(session_start) AS session_date"
    )
    sessions_df.write.partitionBy("session_date").parquet(
        f"{data_dir}/play_sessions.parquet"
    )
    return f"{data_dir},{awkward}"


def test_audit_profiles_are_optional(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, user_accounts=make_accounts("a"), play_sessions=[make_session("a")]
    )
    assert to_sorted_tuples(
        rule_risk_labels(spark, data_dir), "cancelled_limit_recently", "risk_label"
    ) == [(0, "low")]


def test_validation_reports_all_errors(spark, tmp_path):
    invalid_df = (
        frame(spark, "user_accounts", make_accounts("a"))
        .drop("province")
        .withColumn("self_excluded", F.lit("no"))
    )
    invalid_df.write.parquet(f"{tmp_path}/user_accounts.parquet")
    with pytest.raises(
        InputError,
        match="province is missing.*self_excluded is string.*play_sessions is missing",
    ):
        Inputs(spark, str(tmp_path)).validate("user_accounts", "play_sessions")


def test_missing_parquet_column_raises_instead_of_reading_as_null(
    spark, awkward, tmp_path
):
    Inputs(spark, awkward)["play_sessions"].drop("net_loss").write.parquet(
        f"{tmp_path}/play_sessions.parquet"
    )
    with pytest.raises(InputError, match="play_sessions.net_loss is missing"):
        rule_risk_labels(spark, f"{tmp_path},{awkward}")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    assert not table.exists()
    table.replace(pairs(spark, ("a", 1)))
    fail_last_task_expr = "if(id = 3, raise_error('stop'), 1) AS value"
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "string(id) AS id", fail_last_task_expr
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, ["id"])
    assert to_sorted_tuples(table.read()) == [("a", 1)]


def test_replace_does_not_delete_existing_files(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("kept")
    table = ParquetTable(spark, str(tmp_path))
    previous_df = table.replace(pairs(spark, ("a", 1)))
    previous_dir = table.folder()
    assert to_sorted_tuples(table.replace(pairs(spark, ("b", 2)))) == [("b", 2)]
    assert (
        to_sorted_tuples(previous_df) == [("a", 1)]
        and (tmp_path / "unrelated.txt").exists()
    )
    assert table.superseded() == [previous_dir]


def test_upsert_keeps_latest_row_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_FOLDERS", 3)
    table = ParquetTable(spark, str(tmp_path))
    expected = {}
    for batch_id in range(6):
        updates = {
            "always": batch_id,
            f"every third {batch_id % 3}": batch_id,
            f"once {batch_id}": None,
        }
        table.upsert(pairs(spark, *updates.items()), ["id"], turn=batch_id)
        expected |= updates
        assert to_sorted_tuples(table.read()) == sorted(
            expected.items()
        ) and table.notes() == {"turn": batch_id}
    assert len(table.superseded()) == 4


def test_compaction_skips_large_writes_and_other_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "MAX_FOLDERS", 2)
    table = ParquetTable(spark, str(tmp_path), partition="part")
    key_columns = ["part", "id"]
    initial_files = table.replace(
        spark.range(20_000).selectExpr("string(id % 2) AS part", "id", "0 AS value")
    ).inputFiles()
    for batch_id in (1, 2, 3):
        table.upsert(
            spark.range(0, 8 - 2 * batch_id, 2).selectExpr(
                "'0' AS part", "id", f"{batch_id} AS value"
            ),
            key_columns,
        )
    assert to_sorted_tuples(table.read().filter("value > 0"), "id", "value") == [
        (0, 3),
        (2, 2),
        (4, 1),
    ]
    assert (
        table.read().count() == 20_000
        and len(set(table.read().inputFiles()) ^ set(initial_files)) == 1
    )


def test_deletes_only_folders_allocated_by_current_run(spark, tmp_path):
    allocated_dir = Path(workspace.allocate_folder(spark, "scratch", str(tmp_path)))
    allocated_dir.mkdir()
    for folder in (allocated_dir, tmp_path):
        workspace.delete_allocated_folder(spark, str(folder))
    assert tmp_path.exists() and not allocated_dir.exists()


def test_restore_rolls_back_to_previous_version(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.append(pairs(spark, ("a", 1)), step=1)
    table.append(pairs(spark, ("a", 2)), step=2)
    assert to_sorted_tuples(table.read()) == [("a", 1), ("a", 2)]
    table.restore(1)
    assert to_sorted_tuples(table.read()) == [("a", 1)] and table.notes() == {"step": 1}


def test_concurrent_write_is_rejected(spark, tmp_path):
    document = JsonDocument(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        document.publish(
            lambda folder: JsonDocument(spark, str(tmp_path)).write(
                {"by": "the faster job"}
            )
        )
    assert document.read() == {"by": "the faster job"}


def test_csv_report_round_trips_special_characters_and_nulls(spark, tmp_path):
    policies_df = frame(
        spark, "intervention_policies", [*POLICIES, {"policy_key": "all else null"}]
    )
    report = CsvReport(spark, str(tmp_path))
    report.write(policies_df)
    assert_same_rows(report.read(), policies_df)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )
    assert Path(outputs.Outputs(spark).folder).parent == Path(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
