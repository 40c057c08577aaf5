"""Calibration of high-risk scores against the observed rate of high-risk audit outcomes."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.domain import InputError
from riskloom.functions.literals import typed_literal
from riskloom.ml.newton import NewtonSearch
from riskloom.ml.passes import FAN_IN
from riskloom.operators.metrics import MAX_MODELS
from riskloom.operators.sizing import collect_bounded
from riskloom.workspace import checkpoint

MAX_NEWTON_PASSES = 200

# Isotonic step rates are distinct fractions, so n cases yield at most about n^(2/3) steps. This covers a billion cases.
MAX_STEPS = 1_000_000


def fit_isotonic(audited: DataFrame) -> IsotonicRegressionModel | None:
    """Fit an isotonic regression of `outcome` on `risk_score_high`. Return None if there are no cases.

    Cases are pooled on the executors. Spark ML finishes its fit on the driver, so it only receives the step endpoints.
    """
    steps = compute_isotonic_steps(audited)
    if not (num_steps := steps.count()):
        return None
    if num_steps > MAX_STEPS:
        raise InputError(f"More than {MAX_STEPS:,} steps in the calibration map")
    endpoints = steps.selectExpr(
        "explode(array_distinct(array(low, high))) AS risk_score_high",
        "hits / cases AS rate",
        "double(cases) AS cases",
    )
    return IsotonicRegression(
        featuresCol="risk_score_high",
        labelCol="rate",
        weightCol="cases",
        predictionCol="calibrated_score",
    ).fit(endpoints)


def compute_isotonic_steps(audited: DataFrame) -> DataFrame:
    """Return the score ranges (`low` to `high`) where the isotonic fit is constant, with their `cases` and `hits`.

    Pooling adjacent violators gives the same steps in any merge order. Each range partition is therefore pooled
    independently, and the results are repeatedly merged into fewer partitions until one remains.
    """
    # Pre-aggregate by score to avoid partition skew when many users share a score.
    score_counts = audited.groupBy(F.col("risk_score_high").alias("low")).agg(
        F.expr("max(risk_score_high) AS high"),
        F.expr("count(*) AS cases"),
        F.expr("count_if(outcome = 1) AS hits"),
    )
    partitioned = score_counts.repartitionByRange("low")
    while True:
        steps = checkpoint(
            partitioned.sortWithinPartitions("low").mapInArrow(
                _pool_adjacent_violators, score_counts.schema
            )
        )
        if (num_partitions := steps.rdd.getNumPartitions()) <= 1:
            return steps
        partitioned = steps.repartitionByRange(
            math.ceil(num_partitions / FAN_IN), "low"
        )


def with_calibrated_score(
    scores: DataFrame, calibrator: IsotonicRegressionModel | None
) -> DataFrame:
    """Add `calibrated_score`, which is null if `calibrator` is None."""
    return (
        calibrator.transform(scores)
        if calibrator
        else scores.selectExpr("*", "double(NULL) AS calibrated_score")
    )


def fit_sigmoids(audited: DataFrame) -> DataFrame:
    """Fit Platt scaling per `model` and report the Brier score before and after calibration.

    All models are fitted together by Newton's method on standardised scores, with one aggregation by model per pass.
    """
    cases = checkpoint(
        audited.selectExpr("model", "risk_score_high AS score", "outcome")
    )
    model_stats = cases.groupBy("model").agg(
        F.expr("1 / (count_if(outcome = 0) + 2) AS negative_target"),
        F.expr("1 - 1 / (count_if(outcome = 1) + 2) AS positive_target"),
        F.expr("avg(score) AS centre"),
        F.expr(
            "if(min(score) = max(score), 0D, coalesce(try_divide(1, stddev_pop(score)), 0D)) AS scale"
        ),
        F.expr(
            "ln((count_if(outcome = 1) + 1) / (count_if(outcome = 0) + 1)) AS log_odds"
        ),
    )
    stats_by_model = {
        row.model: row for row in collect_bounded(model_stats, MAX_MODELS, "models")
    }
    stats_col = _lookup_by_model(
        {name: row[1:] for name, row in stats_by_model.items()}, model_stats.columns[1:]
    )
    standardised = cases.withColumn("own", stats_col).selectExpr(
        "*",
        "if(outcome = 1, own.positive_target, own.negative_target) AS target",
        "(score - own.centre) * own.scale AS z",
    )
    solvers = {
        name: NewtonSearch(np.array([0.0, row.log_odds]))
        for name, row in stats_by_model.items()
    }
    for _ in range(MAX_NEWTON_PASSES):
        if all(solver.converged for solver in solvers.values()):
            break
        for model, loss, gradient, hessian in _aggregate_newton_terms(
            _with_trial_predictions(standardised, solvers)
        ).collect():
            # If all scores are equal, the slope has zero gradient and the ridge term keeps it at 0.
            solve = partial(np.linalg.solve, np.array(hessian) + 1e-12 * np.eye(2))
            solvers[model].advance(loss, np.array(gradient), solve)
    else:
        raise ArithmeticError("The sigmoid calibration did not converge")

    return (
        _with_trial_predictions(standardised, solvers)
        .groupBy("model")
        .agg(
            F.expr("count(*) AS cases"),
            F.expr("count_if(outcome = 1) AS positives"),
            F.expr("max(trial.slope * own.scale) AS slope"),
            F.expr(
                "max(trial.intercept - trial.slope * own.scale * own.centre) AS intercept"
            ),
            F.expr("avg(pow(score - outcome, 2)) AS brier_before"),
            F.expr("avg(pow(p - outcome, 2)) AS brier_after"),
        )
    )


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge steps, sorted by score, until their rates strictly increase. Rates are compared as exact fractions."""
    steps = []
    for batch in batches:
        for low, high, cases, hits in zip(*batch.to_pydict().values()):
            while steps and steps[-1]["hits"] * cases >= hits * steps[-1]["cases"]:
                previous = steps.pop()
                low = previous["low"]
                cases = cases + previous["cases"]
                hits = hits + previous["hits"]
            steps.append({"low": low, "high": high, "cases": cases, "hits": hits})
    if steps:
        yield pa.RecordBatch.from_pylist(steps)


def _lookup_by_model(
    values_by_model: Mapping[str, Sequence[float]], fields: Sequence[str]
) -> Column:
    """Look up the values for each row's `model` and return them as a struct column."""
    structs = {
        model: dict(zip(fields, values)) for model, values in values_by_model.items()
    }
    return typed_literal(
        structs, f"map<string,struct<{','.join(f'{name}:double' for name in fields)}>>"
    )[F.col("model")]


def _with_trial_predictions(
    cases: DataFrame, solvers: Mapping[str, NewtonSearch]
) -> DataFrame:
    trial_params = _lookup_by_model(
        {model: solver.trial for model, solver in solvers.items()},
        ["slope", "intercept"],
    )
    return (
        cases.withColumn("trial", trial_params)
        .selectExpr("*", "trial.slope * z + trial.intercept AS margin")
        .selectExpr("*", "1 / (1 + exp(-margin)) AS p")
    )


def _aggregate_newton_terms(predictions: DataFrame) -> DataFrame:
    h_zz, h_z, h = (f"sum(p * (1 - p) * {power})" for power in ("z * z", "z", "1"))
    return predictions.groupBy("model").agg(
        F.expr("sum(greatest(margin, 0) + log1p(exp(-abs(margin))) - target * margin)"),
        F.expr("array(sum((p - target) * z), sum(p - target))"),
        F.expr(f"array(array({h_zz}, {h_z}), array({h_z}, {h}))"),
    )
