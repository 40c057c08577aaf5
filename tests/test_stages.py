import pytest
from pyspark.sql import functions as F

from riskloom.domain import CLASS_SCORE_COLUMNS, LABELS, InputError
from riskloom.ml.models import TrainedModel
from riskloom.operators.scores import LIVE_MODEL_SETTING
from riskloom.plans import stages
from riskloom.plans.dashboard.jobs import dashboard_overview, model_governance_report
from riskloom.plans.explanation.jobs import explain_saved_model
from riskloom.plans.features.jobs import build_user_features
from riskloom.plans.intervention.jobs import alert_queue
from riskloom.plans.run import risk_monitoring_run
from riskloom.plans.training.jobs import train_and_score_users
from riskloom.sources.outputs import Outputs, CsvReport
from riskloom.sources.tables import Inputs
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows, macro_f1, to_sorted_tuples
from tests.tables import POLICIES, make_accounts, make_session, write_tables


@pytest.fixture(scope="module")
def finished(spark, medium, tmp_path_factory):
    outputs = Outputs(spark, str(tmp_path_factory.mktemp("run")))
    return (
        risk_monitoring_run(spark, medium, outputs.folder).toArrow().to_pandas(),
        outputs,
    )


def test_full_run_assigns_actions_to_all_users_and_ranks_alerts(finished):
    users_pdf, _ = finished
    assert (
        len(users_pdf) == users_pdf.user_id.nunique() == 1_001
        and macro_f1(users_pdf) >= 0.7
    )
    assert users_pdf.drop(columns="queue_position").notna().all(axis=None)
    assert users_pdf.alert_required.eq(
        (users_pdf.predicted_risk_label != "low") | (users_pdf.anomaly_flag == 1)
    ).all()
    assert users_pdf.queue_position.notna().eq(users_pdf.alert_required).all()
    alerts_pdf = users_pdf.query("alert_required == 1").assign(
        level=users_pdf.predicted_risk_label.map(LABELS.index)
    )
    sort_keys = ["level", "operational_priority_score", "risk_score_high", "user_id"]
    sorted_alerts_pdf = alerts_pdf.sort_values(
        sort_keys, ascending=[False, False, False, True]
    )
    assert list(sorted_alerts_pdf.queue_position) == list(range(1, len(alerts_pdf) + 1))


def test_training_reports_selected_model_and_metrics(finished):
    users_pdf, outputs = finished
    metrics = outputs.document("metrics").read()
    metadata = outputs.model("metadata").read()
    best_model = max(
        metrics["comparison"],
        key=lambda model: (
            model["recall_high"],
            model["f1_high"],
            model["pr_auc_high"],
        ),
    )
    test_pdf = (
        outputs.table("predictions")
        .read()
        .where("split = 'test'")
        .toArrow()
        .to_pandas()
    )
    assert {metrics["selected_model"]} == {best_model["model"]} == set(test_pdf.model)
    assert (
        best_model["macro_f1"] == pytest.approx(macro_f1(test_pdf))
        and best_model["macro_f1"] >= 0.6
    )
    assert metrics["test_size"] == len(test_pdf)
    assert metrics["label_counts"] == users_pdf.true_risk_label.value_counts().to_dict()
    assert not set(metadata["input_columns"]) & set(metadata["excluded_columns"])
    expected_counts = {
        "model_comparison": 2,
        "classification_report": 12,
        "confusion_matrix": 6,
    }
    expected_counts["global_importance"] = len(metadata["transformed_columns"])
    assert {
        name: outputs.report(name).read().count() for name in expected_counts
    } == expected_counts


def test_saved_models_reproduce_predictions_and_attributions_match_margins(finished):
    _, outputs = finished
    features_df = outputs.table("features").read()
    columns = ["user_id", *CLASS_SCORE_COLUMNS, "anomaly_score"]
    model = TrainedModel.load(outputs.model("risk"))
    scored_df = model.score(features_df)
    assert_same_rows(
        scored_df.select(columns),
        outputs.table("predictions").read().select(columns),
        tolerance=0,
    )

    contributions_df = (
        outputs.table("attribution_log")
        .read()
        .groupBy("user_id")
        .agg(F.sum("contribution").alias("pushes"))
    )
    assert (
        scored_df.join(contributions_df, "user_id")
        .selectExpr("stddev(margin_high - pushes)")
        .first()[0]
        < 1e-9
    )


def test_downstream_jobs_read_run_outputs(spark, medium, finished, configure):
    users_pdf, outputs = finished
    configure(LIVE_MODEL_SETTING, "the live model of another log")
    data_dir = f"{outputs.folder},{medium}"
    assert (
        dashboard_overview(spark, data_dir).first().alerts
        == users_pdf.alert_required.sum()
    )
    assert_same_rows(alert_queue(spark, data_dir), outputs.table("alerts").read())


def test_governance_report_summarizes_test_split_of_completed_run(
    spark, finished, tmp_path
):
    _, run_outputs = finished
    report_pdf = (
        model_governance_report(spark, "nowhere", str(tmp_path), run_outputs.folder)
        .toPandas()
        .set_index("actual_label")
    )
    test_pdf = (
        run_outputs.table("predictions").read().where("split = 'test'").toPandas()
    )
    selected_pdf = report_pdf[report_pdf.selected]
    assert (
        len(report_pdf) == 6
        and report_pdf.top_features.notna().eq(report_pdf.selected).all()
    )
    for (actual, predicted), user_count in test_pdf.value_counts(
        ["true_risk_label", "predicted_risk_label"]
    ).items():
        assert selected_pdf.at[actual, f"pred_{predicted}"] == user_count
    assert (
        selected_pdf.test_users.to_dict()
        == test_pdf.true_risk_label.value_counts().to_dict()
    )
    assert list(selected_pdf.macro_f1) == pytest.approx([macro_f1(test_pdf)] * 3)

    importance_df = (
        run_outputs.table("attribution_log")
        .read()
        .groupBy("feature")
        .agg(F.expr("-sum(abs(contribution)) AS size"))
    )
    top_features = [
        feature
        for _, feature in to_sorted_tuples(importance_df, "size", "feature")[:20]
    ]
    saved_importance_df = (
        Outputs(spark, str(tmp_path)).report("governance/global_importance").read()
    )
    assert set(selected_pdf.top_features) == {" | ".join(top_features)}
    assert to_sorted_tuples(saved_importance_df, "importance_rank", "feature") == list(
        enumerate(top_features, 1)
    )


def test_governance_report_runs_training_or_logs_missing_reports(
    spark, small, tmp_path, brief_boosting, caplog
):
    run_outputs = Outputs(spark, f"{tmp_path}/run")
    report_outputs = Outputs(spark, f"{tmp_path}/page")
    full_df = model_governance_report(spark, small, run_outputs.folder)
    run_outputs.report("global_importance").restore(0)
    partial_df = model_governance_report(
        spark, small, report_outputs.folder, run_outputs.folder
    )
    assert_same_rows(
        partial_df, full_df.withColumn("top_features", F.lit(None).cast("string"))
    )
    report_paths = [
        f"reports/governance/{name}"
        for name in ("model_comparison", "confusion_matrix", "global_importance")
    ]
    assert (
        report_outputs.missing(*report_paths) == report_paths[2:]
        and "global_importance" in caplog.text
    )


@pytest.fixture
def without_sessions(spark, awkward, tmp_path) -> str:
    """Return a directory with the stored features and all input tables except the features' source tables."""
    build_user_features(spark, awkward, str(tmp_path))
    raw_tables = ("user_accounts", "play_sessions", "audit_profiles")
    return write_tables(
        tmp_path,
        **{
            name: rows
            for name, rows in generate_edge_case_tables().items()
            if name not in raw_tables
        },
    )


def test_run_reuses_stored_features_and_recomputes_when_inputs_change(
    spark, without_sessions, tmp_path, brief_boosting
):
    outputs = Outputs(spark, without_sessions)

    def rerun_and_get_versions() -> list[int]:
        risk_monitoring_run(spark, without_sessions, without_sessions)
        return [
            outputs.table(name).version()
            for name in ("features", "predictions", "recommendations")
        ]

    risk_monitoring_run(spark, without_sessions, without_sessions, stage="training")
    assert rerun_and_get_versions() == [1, 1, 1]
    write_tables(
        tmp_path,
        intervention_policies=[policy | {"audit_required": 1} for policy in POLICIES],
    )
    assert rerun_and_get_versions() == [1, 1, 2]
    for version in (2, 3):
        write_tables(
            tmp_path,
            user_accounts=make_accounts("a"),
            play_sessions=[make_session("a")] * version,
        )
        assert rerun_and_get_versions() == [version, version, version + 1]
    assert to_sorted_tuples(outputs.table("recommendations").read(), "sessions_7d") == [
        (3,)
    ]


def test_restart_reruns_only_incomplete_or_stale_stages(
    spark, small, tmp_path, monkeypatch, brief_boosting, caplog
):
    def run_and_get_stages(**options) -> list[str]:
        caplog.clear()
        with caplog.at_level("INFO", "riskloom"):
            risk_monitoring_run(spark, small, str(tmp_path), **options)
        return [
            message.split()[-1]
            for message in caplog.messages
            if message.startswith("Running stage")
        ]

    original_write = CsvReport.write
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            CsvReport,
            "write",
            lambda report, *a, **k: (
                1 / 0
                if "importance" in report.path
                else original_write(report, *a, **k)
            ),
        )
        run_and_get_stages()
    assert Outputs(spark, str(tmp_path)).missing("top_drivers", "recommendations") == [
        "recommendations"
    ]
    with pytest.raises(InputError, match="needs stage explanation"):
        run_and_get_stages(stage="intervention")
    assert run_and_get_stages() == ["explanation", "intervention"]
    assert run_and_get_stages() == []
    assert run_and_get_stages(stage="explanation") == ["explanation"]
    assert run_and_get_stages() == ["intervention"]
    explain_saved_model(spark, small, str(tmp_path))
    assert run_and_get_stages() == ["explanation", "intervention"]
    assert run_and_get_stages(run_date="2026-04-06") == [
        "features",
        "training",
        "explanation",
        "intervention",
    ]
    assert (
        Inputs(spark, str(tmp_path))["score_log"].select("run_date").distinct().count()
        == 2
    )


def test_validation_failure_aborts_run(spark, tmp_path):
    with pytest.raises(InputError, match="play_sessions is missing"):
        risk_monitoring_run(
            spark,
            write_tables(tmp_path, user_accounts=make_accounts("a")),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_stages_report_missing_or_invalid_inputs(spark, small, tmp_path):
    inputs = Inputs(spark, str(tmp_path))
    outputs = Outputs(spark, str(tmp_path))
    with pytest.raises(
        InputError, match="predictions, features, top_drivers, intervention_policies"
    ):
        stages.run_intervention_stage(inputs, outputs)
    with pytest.raises(InputError, match="some of logistic, boosted, fallback"):
        stages.run_training_stage(outputs, ["forest"])
    with pytest.raises(InputError, match="Missing inputs: features"):
        stages.run_training_stage(outputs)
    features_df = stages.run_feature_stage(Inputs(spark, small), outputs)
    invalid_cases = {
        "risk_label": features_df.drop("risk_label"),
        "severe": features_df.withColumn("risk_label", F.lit("severe")),
    }
    for expected_error, invalid_df in invalid_cases.items():
        outputs.table("features").replace(invalid_df)
        with pytest.raises(InputError, match=expected_error):
            stages.run_training_stage(outputs)


def test_training_handles_single_user(spark, tmp_path, brief_boosting):
    data_dir = write_tables(
        tmp_path, user_accounts=make_accounts("a"), play_sessions=[]
    )
    assert to_sorted_tuples(
        train_and_score_users(spark, data_dir),
        "split",
        "risk_level",
        "risk_score",
        "anomaly_flag",
    ) == [("train", "low", 1, 0)]
