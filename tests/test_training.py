import numpy as np
import pandas as pd
import pytest

from riskloom.domain import CLASS_SCORE_COLUMNS, LABELS, InputError
from riskloom.ml.arrays import UNSEEN_CATEGORY
from riskloom.ml.models import TrainedModel, with_upheld_probability
from riskloom.ml.preprocess import MODEL_INPUTS, Preprocessor
from riskloom.ml.saved import SavedLinear, SavedTrees
from riskloom.operators import sizing
from riskloom.operators.features import compute_user_features
from riskloom.plans.training import jobs
from riskloom.sources.outputs import Outputs
from riskloom.sources.tables import Inputs
from tests.awkward import generate_edge_case_tables
from tests.compare import (
    assert_same_rows,
    run_reference_sql,
    macro_f1,
    to_sorted_tuples,
)
from tests.tables import write_tables


def load_user_features(spark, data_dir):
    return compute_user_features(*Inputs(spark, data_dir).raw())


def assert_valid_predictions(predictions_pdf: pd.DataFrame, data_dir: str) -> None:
    labels_pdf = run_reference_sql("rule_risk_labels", data_dir).to_pandas()
    assert sorted(
        zip(predictions_pdf.user_id, predictions_pdf.true_risk_label)
    ) == sorted(zip(labels_pdf.user_id, labels_pdf.risk_label))
    scores = predictions_pdf[list(CLASS_SCORE_COLUMNS)].to_numpy()
    assert (
        predictions_pdf.notna().all(axis=None)
        and scores.min() >= 0
        and scores.sum(axis=1) == pytest.approx(1)
    )
    assert list(predictions_pdf.predicted_risk_label) == [
        LABELS[label_id] for label_id in scores.argmax(axis=1)
    ]


def test_stratified_split_counts_match_class_weights(spark, awkward):
    test_counts_df = (
        jobs.stratified_split(spark, awkward)
        .where("split = 'test'")
        .groupBy("risk_label", "label_id")
        .count()
    )
    assert to_sorted_tuples(test_counts_df) == to_sorted_tuples(
        jobs.class_weights(spark, awkward), "risk_label", "label_id", "test_users"
    )


def test_preprocessing_imputes_nulls_and_ignores_unseen_categories(spark):
    schema = "amount double, same int, unknown double, colour string, nothing string"
    train_rows = [
        (-1.0, 7, None, "b", None),
        (1.0, 7, None, "a", None),
        (None, 7, None, None, None),
    ]
    preprocessor = Preprocessor.fit(
        train_df := spark.createDataFrame(train_rows, schema), train_df.columns
    )
    feature_names = ["amount", "same", "unknown", "colour_a", "colour_b"]
    assert to_sorted_tuples(preprocessor.table, "input", "feature") == list(
        enumerate(feature_names)
    )
    test_df = spark.createDataFrame(
        [(None, 9, 1.0, None, "x"), (3.0, None, None, "c", None)], schema
    )
    transformed_rows = to_sorted_tuples(
        preprocessor.transform(test_df), "inputs", "categories", "colour"
    )
    assert transformed_rows == [
        ([0, 0, 0], [3], None),
        ([3, 0, 0], [UNSEEN_CATEGORY], "c"),
    ]
    feature_values = to_sorted_tuples(
        preprocessor.named_values(test_df, ["nothing"]), "nothing", "feature", "value"
    )
    assert len(feature_values) == 10 and [row for row in feature_values if row[2]] == [
        (None, "amount", 3),
        ("x", "colour_a", 1),
    ]


def test_imputes_median_even_if_training_data_had_no_nulls(spark):
    preprocessor = Preprocessor.fit(
        spark.createDataFrame([(1,), (2,), (99,)], "amount int"), ["amount"]
    )
    null_df = spark.createDataFrame([(None,)], "amount int")
    assert to_sorted_tuples(
        preprocessor.transform(null_df, scaled=False), "inputs", "categories"
    ) == [([2], [])]


@pytest.mark.parametrize("broadcast_rows", [sizing.MAX_BROADCAST_ROWS, 100])
def test_encodes_every_category_of_high_cardinality_column(
    spark, like_a_cluster, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", broadcast_rows)
    df = spark.range(45_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 'usual', string(id)) AS colour"
    )
    preprocessor = Preprocessor.fit(df, df.columns)
    assert preprocessor.names_at([1, preprocessor.width - 1]) == {
        1: "colour_usual",
        30_001: "colour_9998",
    }
    transformed_df = preprocessor.transform(df)
    encoded_pdf = transformed_df.selectExpr(
        "colour", "categories[0] AS input", "spark_partition_id() AS task"
    ).toPandas()
    assert dict(zip(encoded_pdf.input, encoded_pdf.colour)) == dict(
        to_sorted_tuples(preprocessor.table.dropna(), "input", "category")
    )
    assert (
        len(encoded_pdf) == 45_000
        and encoded_pdf.task.value_counts(normalize=True).max() < 0.2
    )


def test_saved_preprocessor_reproduces_model_inputs(spark, awkward, tmp_path):
    jobs.preprocess_stats(spark, awkward, str(tmp_path))
    saved_stats = (
        Outputs(spark, str(tmp_path)).table(f"preprocessing/{kind}").read()
        for kind in ("numeric", "categories")
    )
    preprocessor = Preprocessor.from_statistics(*saved_stats)
    values_df = preprocessor.named_values(
        load_user_features(spark, awkward), ["user_id"]
    )
    assert_same_rows(
        values_df,
        run_reference_sql("preprocess_transform", awkward).drop_columns("label_id"),
    )


def test_models_report_missing_columns(spark, awkward):
    inputs = Inputs(spark, awkward)
    incomplete_df = load_user_features(spark, awkward).drop(
        "sessions_7d", "net_loss_30d"
    )
    tree_model = SavedTrees.load(inputs["model_leaves"])
    linear_model = SavedLinear.load(inputs["model_terms"])
    assert len(MODEL_INPUTS) == 84
    for method in (
        Preprocessor.fit,
        tree_model.score,
        tree_model.attributions,
        linear_model.score,
    ):
        with pytest.raises(InputError, match="net_loss_30d, sessions_7d"):
            method(incomplete_df)


@pytest.mark.parametrize(
    ("job", "name", "least_f1", "least_recall"),
    [
        (jobs.train_logistic_baseline, "logistic", 0.78, 0.75),
        (jobs.train_boosted_trees, "boosted", 0.94, 0.85),
        (jobs.train_fallback_trees, "fallback", 0.94, 0.85),
    ],
)
def test_model_meets_metric_thresholds_and_reproduces_scores_after_reload(
    spark, large, tmp_path, job, name, least_f1, least_recall
):
    result_df = job(spark, large, str(tmp_path))
    predictions_pdf = result_df.toArrow().to_pandas()
    assert_valid_predictions(predictions_pdf, large)
    test_pdf = predictions_pdf.query("split == 'test'")
    recall = (
        test_pdf.query("true_risk_label == 'high'")
        .predicted_risk_label.eq("high")
        .mean()
    )
    assert macro_f1(test_pdf) >= least_f1 and recall >= least_recall

    outputs = Outputs(spark, f"{tmp_path}/{name}")
    saved_metrics = outputs.report("model_comparison").read().first()
    assert saved_metrics.cases == len(test_pdf)
    assert (saved_metrics.macro_f1, saved_metrics.recall_high) == pytest.approx(
        (macro_f1(test_pdf), recall)
    )
    rescored_df = TrainedModel.load(outputs.model("risk")).classifier.score(
        load_user_features(spark, large)
    )
    assert_same_rows(
        rescored_df.select("user_id", *CLASS_SCORE_COLUMNS),
        result_df.select("user_id", *CLASS_SCORE_COLUMNS),
        tolerance=0,
    )


def test_selected_model_meets_metric_thresholds_on_10k_users(spark, large):
    predictions_pdf = jobs.train_and_score_users(spark, large).toArrow().to_pandas()
    assert_valid_predictions(predictions_pdf, large)
    test_pdf = predictions_pdf.query("split == 'test'")
    recall = (
        test_pdf.query("true_risk_label == 'high'")
        .predicted_risk_label.eq("high")
        .mean()
    )
    assert (
        set(predictions_pdf.model) == {"boosted"}
        and macro_f1(test_pdf) >= 0.94
        and recall >= 0.85
    )


def test_anomaly_detector_flags_outliers_at_contamination_rate(spark, medium, tmp_path):
    result_df = jobs.anomaly_scores(spark, medium, str(tmp_path))
    scores_pdf = result_df.toArrow().to_pandas().set_index("user_id")
    train_pdf = scores_pdf.query("split == 'train'")
    assert abs(train_pdf.anomaly_flag.sum() - 0.04 * len(train_pdf)) <= 1
    assert list(scores_pdf.isolation_score - scores_pdf.anomaly_score) == pytest.approx(
        [np.percentile(train_pdf.isolation_score, 96)] * len(scores_pdf)
    )
    numeric_pdf = (
        run_reference_sql("numeric_inputs", medium)
        .to_pandas()
        .pivot(index="user_id", columns="feature")
    )
    squared_distance = (
        ((numeric_pdf - numeric_pdf.mean()) / numeric_pdf.std()) ** 2
    ).sum(axis=1)
    assert (
        squared_distance[scores_pdf.query("anomaly_flag == 1").index]
        >= squared_distance.quantile(0.8)
    ).mean() >= 0.8

    loaded_detector = TrainedModel.load(
        Outputs(spark, str(tmp_path)).model("anomaly")
    ).detector
    expected_df = result_df.drop("split")
    assert_same_rows(
        loaded_detector.score(load_user_features(spark, medium)).select(
            expected_df.columns
        ),
        expected_df,
        tolerance=0,
    )


def test_four_week_old_model_passes_out_of_time_validation(spark, medium, tmp_path):
    predictions_pdf = (
        jobs.out_of_time_validation(spark, medium, str(tmp_path)).toArrow().to_pandas()
    )
    assert_valid_predictions(predictions_pdf, medium)
    weekly_labels_pdf = run_reference_sql("weekly_label_backfill", medium).to_pandas()
    earlier_labels_pdf = weekly_labels_pdf[
        weekly_labels_pdf.cutoff
        == weekly_labels_pdf.cutoff.max() - pd.Timedelta(days=28)
    ]
    assert dict(
        zip(predictions_pdf.user_id, predictions_pdf.earlier_risk_label)
    ) == dict(zip(earlier_labels_pdf.user_id, earlier_labels_pdf.risk_label))
    report_df = (
        Outputs(spark, str(tmp_path)).report("out_of_time_classification_report").read()
    )
    assert dict(to_sorted_tuples(report_df, "class_name", "f1_score"))[
        "macro avg"
    ] == pytest.approx(macro_f1(predictions_pdf))
    assert macro_f1(predictions_pdf) >= 0.7


def test_feedback_model_predicts_review_outcomes(spark, large, tmp_path):
    result_df = jobs.review_feedback_model(spark, large, str(tmp_path))
    users_pdf = result_df.toArrow().to_pandas()
    reviews_pdf = pd.read_parquet(f"{large}/alert_reviews.parquet").dropna(
        subset="closed_at"
    )
    reviews_pdf = reviews_pdf.merge(
        pd.read_parquet(f"{large}/user_accounts.parquet"), on="user_id"
    )
    reviews_pdf["upheld"] = (
        reviews_pdf.outcome.str.lower()
        .str.strip(" ")
        .map({"dismissed": 0, "confirmed": 1, "escalated": 1})
    )
    latest_outcomes = (
        reviews_pdf.dropna(subset="upheld")
        .sort_values(["closed_at", "review_id"])
        .groupby("user_id")
        .upheld.last()
    )
    assert (
        users_pdf.query("split != 'unlabelled'").set_index("user_id").upheld.to_dict()
        == latest_outcomes.to_dict()
    )

    test_pdf = users_pdf.query("split == 'test'")
    upheld_scores, dismissed_scores = (
        test_pdf.upheld_probability[test_pdf.upheld == label].to_numpy()
        for label in (1, 0)
    )
    roc_auc = (np.sign(upheld_scores[:, None] - dismissed_scores).mean() + 1) / 2
    outputs = Outputs(spark, str(tmp_path))
    assert roc_auc >= 0.7 and outputs.document("review_feedback_metrics").read()[
        "roc_auc"
    ] == pytest.approx(roc_auc)
    loaded_classifier = TrainedModel.load(outputs.model("review_feedback")).classifier
    rescored_df = with_upheld_probability(
        load_user_features(spark, large), loaded_classifier
    )
    assert_same_rows(
        *(
            df.select("user_id", "upheld_probability")
            for df in (rescored_df, result_df)
        ),
        tolerance=0,
    )


@pytest.mark.parametrize(
    ("outcome", "probability"),
    [("confirmed", 1.0), ("dismissed", 0.0), ("undecided", None)],
)
def test_single_class_outcomes_yield_constant_probability(
    spark, tmp_path, outcome, probability
):
    tables = generate_edge_case_tables()
    reviews = [review | {"outcome": outcome} for review in tables["alert_reviews"]]
    result_df = jobs.review_feedback_model(
        spark, write_tables(tmp_path, **tables | {"alert_reviews": reviews})
    )
    assert to_sorted_tuples(result_df, "upheld_probability") == [(probability,)] * len(
        tables["user_accounts"]
    )
