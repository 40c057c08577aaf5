"""Test that a published model is sufficient to run the daily jobs, for any model type or category cardinality."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from riskloom.ml.models import TrainedModel, fit_classifier
from riskloom.ml.preprocess import Preprocessor
from riskloom.ml.saved import MARGIN_COLUMNS
from riskloom.operators import sizing
from riskloom.plans.explanation.jobs import linear_attributions, tree_attributions
from riskloom.plans.ingestion.jobs import incremental_feature_refresh
from riskloom.plans.intervention.jobs import refresh_alerts_after_feed
from riskloom.sources.outputs import Outputs
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def daily(spark, small, tmp_path_factory) -> Outputs:
    """Return outputs with pre- and post-feed features, phrases and policies, but no sessions, scores or models."""
    output_dir = tmp_path_factory.mktemp("daily")
    incremental_feature_refresh(spark, small, str(output_dir))
    for name in ("driver_phrases", "intervention_policies"):
        (output_dir / f"{name}.parquet").symlink_to(f"{small}/{name}.parquet")
    return Outputs(spark, str(output_dir))


def assert_same_margins(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_rows(
        *(df.select("user_id", *MARGIN_COLUMNS) for df in (actual, expected)),
        tolerance=0,
    )


@pytest.mark.parametrize("boosting", [None])
def test_published_model_retains_rarest_category(
    spark, tmp_path, monkeypatch, boosting
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 500)
    train_df = spark.range(12_005).selectExpr(
        "string(id) AS user_id",
        "if(id % 2 = 0, 2D, 90D + id % 7) AS amount",
        "CASE WHEN id >= 12000 THEN 'rarest' WHEN id < 3000 THEN 'usual' ELSE 'p' || id DIV 6 END AS province",
        "CASE WHEN id >= 12000 THEN 'high' WHEN id % 2 = 0 THEN 'low' ELSE 'medium' END AS risk_label",
    )
    preprocessor = Preprocessor.fit(train_df, ["amount", "province"])
    model_store = Outputs(spark, str(tmp_path)).model("m")
    TrainedModel(
        "made up", preprocessor, fit_classifier(train_df, preprocessor, boosting)
    ).publish(model_store)
    model = TrainedModel.load(model_store)
    assert model.preprocessor.names_at([model.preprocessor.width - 1]) == {
        1_502: "province_rarest"
    }

    rows = [
        ("gaps", None, None),
        ("filled", 2.0, "usual"),
        ("rare", 2.0, "rarest"),
        ("unseen", 95.0, "elsewhere"),
    ]
    new_users_df = spark.createDataFrame(
        rows, "user_id string, amount double, province string"
    )
    predictions = {
        row.user_id: row for row in model.classifier.score(new_users_df).collect()
    }
    assert [predictions[row[0]].predicted_risk_label for row in rows] == [
        "low",
        "low",
        "high",
        "medium",
    ]
    assert [predictions["gaps"][name] for name in MARGIN_COLUMNS] == [
        predictions["filled"][name] for name in MARGIN_COLUMNS
    ]

    attributions_df, base_value = model.classifier.explain(new_users_df)
    contributions = (
        attributions_df.toPandas().set_index(["user_id", "feature"]).contribution
    )
    assert contributions["rare"].idxmax() == "province_rarest" and len(
        contributions
    ) <= 4 * len(rows)
    totals = (base_value + contributions.groupby("user_id").sum()).to_dict()
    assert totals == pytest.approx(
        {user_id: row.margin_high for user_id, row in predictions.items()}
    )
