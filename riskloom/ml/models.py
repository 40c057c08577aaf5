"""Fit models on feature rows and publish them as self-contained artifacts for downstream jobs."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.domain import LABELS, InputError
from riskloom.functions.labels import label_id
from riskloom.ml.boosting import BoostingSettings, fit_boosted
from riskloom.ml.isolation import IsolationForest, fit_isolation_forest
from riskloom.ml.linear import fit_logistic
from riskloom.ml.preprocess import Preprocessor
from riskloom.ml.saved import SavedLinear, SavedTrees
from riskloom.operators.ordering import compute_exact_percentile
from riskloom.session import run_concurrently
from riskloom.sources import files
from riskloom.sources.outputs import VersionedOutput

# Users whose isolation score exceeds this percentile of the training scores are flagged as anomalous.
ANOMALY_PERCENTILE = 96

# Artifacts of a published model. A model contains at most one of the two classifiers.
INPUTS = "model_inputs.parquet"
FOREST = "anomaly_forest.json"
LEAVES, TERMS = CLASSIFIERS = {
    f"{model_cls.table_name}.parquet": model_cls
    for model_cls in (SavedTrees, SavedLinear)
}

Classifier = SavedTrees | SavedLinear


def fit_classifier(
    training: DataFrame, preprocessor: Preprocessor, boosting: BoostingSettings | None
) -> Classifier:
    """Fit a `risk_label` classifier: boosted trees if `boosting` is given, otherwise the logistic baseline."""
    inputs_df = preprocessor.transform(training).withColumn(
        "class_id", label_id("risk_label")
    )
    if boosting:
        return SavedTrees.of_fit(
            fit_boosted(inputs_df, preprocessor.width, boosting), preprocessor
        )
    return SavedLinear.of_fit(
        fit_logistic(inputs_df, preprocessor.width, len(LABELS)), preprocessor
    )


def fit_verdict_model(training: DataFrame) -> SavedLinear:
    """Fit a model of whether analysts `upheld` an alert. Classes are unweighted to keep probabilities calibrated."""
    preprocessor = Preprocessor.fit(training)
    inputs_df = preprocessor.transform(training).withColumn("class_id", F.col("upheld"))
    model = fit_logistic(inputs_df, preprocessor.width, classes=2, balanced=False)
    return SavedLinear.of_fit(model, preprocessor, ("dismissed", "upheld"))


def with_upheld_probability(features_df: DataFrame, model: SavedLinear) -> DataFrame:
    probability_sql = "1 / (1 + exp(margins[0] - margins[1])) AS upheld_probability"
    return model.with_margins(features_df).selectExpr(
        "* EXCEPT (margins)", probability_sql
    )


@dataclass(frozen=True)
class AnomalyDetector:
    """Unsupervised detector that flags outlier users with an isolation forest."""

    preprocessor: Preprocessor
    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(cls, training: DataFrame, preprocessor: Preprocessor) -> "AnomalyDetector":
        """Fit the isolation forest, then derive the threshold from the scores of all training users."""
        inputs_df = preprocessor.transform(training)
        forest = fit_isolation_forest(inputs_df)
        scores_df = inputs_df.select(forest.isolation_score().alias("score"))
        return cls(
            preprocessor,
            forest,
            compute_exact_percentile(scores_df, "score", ANOMALY_PERCENTILE)
            .collect()[0]
            .percentile,
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add `isolation_score`, `anomaly_score` (the isolation score minus the threshold) and `anomaly_flag`."""
        return (
            self.preprocessor.transform(features_df)
            .withColumn("isolation_score", self.forest.isolation_score())
            .withColumn("anomaly_score", F.col("isolation_score") - self.threshold)
            .selectExpr(
                "* EXCEPT (inputs, categories)",
                "int(anomaly_score > 0) AS anomaly_flag",
            )
        )


@dataclass(frozen=True)
class TrainedModel:
    """Output of a training run: a preprocessor with a classifier, an anomaly detector, or both.

    All artifacts are written to one directory and committed atomically, so readers never mix two training runs.
    """

    name: str
    preprocessor: Preprocessor
    classifier: Classifier | None = None
    detector: AnomalyDetector | None = None

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the classifier scores, a copy of the predicted label as `risk_level`, and the anomaly columns."""
        scored_df = self.classifier.score(features_df).withColumn(
            "risk_level", F.col("predicted_risk_label")
        )
        return self.detector.score(scored_df)

    def publish(self, output: VersionedOutput) -> None:
        def write_artifacts(directory: str) -> None:
            write_tasks = [
                partial(
                    self.preprocessor.table.hint("rebalance").write.parquet,
                    f"{directory}/{INPUTS}",
                )
            ]
            if self.classifier:
                writer = self.classifier.table.hint("rebalance").write
                write_tasks.append(
                    partial(
                        writer.parquet,
                        f"{directory}/{self.classifier.table_name}.parquet",
                    )
                )
            if self.detector:
                forest_json = json.dumps(
                    {
                        "forest": vars(self.detector.forest),
                        "threshold": self.detector.threshold,
                    }
                )
                files.write_new_text(output.spark, f"{directory}/{FOREST}", forest_json)
            run_concurrently(output.spark, *write_tasks)

        artifacts = [
            INPUTS,
            self.classifier and f"{self.classifier.table_name}.parquet",
            self.detector and FOREST,
        ]
        output.publish(
            write_artifacts,
            notes={"model": self.name, "parts": list(filter(None, artifacts))},
        )

    @classmethod
    def load(
        cls, output: VersionedOutput, required_parts: Sequence[str] = ()
    ) -> "TrainedModel":
        """Load the current model from `output`. Raise one error listing all missing published or required parts."""
        spark, (directory, metadata) = output.spark, output.current()
        expected_parts = dict.fromkeys([*metadata["parts"], *required_parts])
        if missing := [
            part
            for part in expected_parts
            if not files.exists(spark, f"{directory}/{part}")
        ]:
            raise InputError(
                f"Parts missing from the {metadata['model']} model at {output.path}: {', '.join(missing)}"
            )
        preprocessor = Preprocessor(spark.read.parquet(f"{directory}/{INPUTS}"))
        classifier = None
        detector = None
        for part in expected_parts.keys() & CLASSIFIERS:
            classifier = CLASSIFIERS[part].load(
                spark.read.parquet(f"{directory}/{part}"), preprocessor
            )
        if FOREST in expected_parts:
            payload = json.loads(files.read_text(spark, f"{directory}/{FOREST}"))
            detector = AnomalyDetector(
                preprocessor, IsolationForest(**payload["forest"]), payload["threshold"]
            )
        return cls(metadata["model"], preprocessor, classifier, detector)
