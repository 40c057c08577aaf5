"""Test jobs with fitted or approximate results against brute-force reference implementations."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import IsotonicRegressionModel

from riskloom.definitions import render_sql_definition
from riskloom.domain import InputError
from riskloom.ml import calibration
from riskloom.operators import metrics
from riskloom.plans.evaluation import jobs
from riskloom.plans.monitoring.jobs import active_users_approx, score_quantiles_approx
from riskloom.sources.outputs import Outputs
from tests.compare import assert_same_rows, to_sorted_tuples, run_sql

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(params=["awkward", "medium"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def load_audited_cases(data_dir: str) -> pd.DataFrame:
    sql = f"""
        SELECT model, risk_score_high AS score, (synthetic_profile = 'high')::INT AS outcome
        FROM ({render_sql_definition("levelled_scores")}) JOIN audit_profiles USING (user_id)
        WHERE is_newest AND synthetic_profile IN ('low', 'medium', 'high')
    """
    return run_sql(sql, data_dir).to_pandas()


def assert_optimal_sigmoids(fitted_df, cases: pd.DataFrame) -> None:
    fits_by_model = {row.model: row for row in fitted_df.collect()}
    assert set(fits_by_model) == set(cases.model)
    for model, group in cases.groupby("model"):
        fit = fits_by_model[model]
        positives = group.outcome.sum()
        targets = np.where(
            group.outcome,
            (positives + 1) / (positives + 2),
            1 / (len(group) - positives + 2),
        )
        calibrated = 1 / (1 + np.exp(-fit.slope * group.score - fit.intercept))
        assert [
            (calibrated - targets).sum(),
            (calibrated - targets) @ group.score,
        ] == pytest.approx([0, 0], abs=1e-8)
        brier_scores = [
            ((scores - group.outcome) ** 2).mean()
            for scores in (group.score, calibrated)
        ]
        assert (fit.cases, fit.positives) == (len(group), positives)
        assert [fit.brier_before, fit.brier_after] == pytest.approx(brier_scores)


def test_isotonic_calibration_matches_min_max_formula(spark, data, tmp_path):
    points = (
        load_audited_cases(data)
        .query("model == 'boosted'")
        .groupby("score")
        .outcome.agg(["sum", "count"])
    )
    cum_positives, cum_cases = (np.append(0, points[name].cumsum()) for name in points)
    fitted = [
        (
            (cum_positives[i + 1 :] - cum_positives[: i + 1, None])
            / (cum_cases[i + 1 :] - cum_cases[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(points))
    ]
    result_df = jobs.isotonic_calibration(spark, data, str(tmp_path))
    result_pdf = result_df.toArrow().to_pandas()
    assert result_pdf.calibrated_score.to_numpy() == pytest.approx(
        np.interp(result_pdf.risk_score_high, points.index, fitted)
    )
    saved_model = IsotonicRegressionModel.load(
        Outputs(spark, str(tmp_path)).model("isotonic_calibration").folder()
    )
    assert_same_rows(
        saved_model.transform(result_df.drop("calibrated_score")), result_df
    )


def test_isotonic_steps_pool_across_tasks_and_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(calibration, "FAN_IN", 2)
    # The positive rate rises by 0.1 per score, then 100 negatives at the top score force most steps to be pooled.
    cases = [
        (decile / 10, int(i < decile)) for decile in range(10) for i in range(10)
    ] + [(1.0, 0)] * 100
    audited_df = spark.createDataFrame(cases, "risk_score_high double, outcome int")
    expected = [
        (0.0, 0.0, 10, 0),
        (0.1, 0.1, 10, 1),
        (0.2, 0.2, 10, 2),
        (0.3, 1.0, 170, 42),
    ]
    assert to_sorted_tuples(calibration.compute_isotonic_steps(audited_df)) == expected
    monkeypatch.setattr(calibration, "MAX_STEPS", 3)
    with pytest.raises(InputError, match="More than 3 steps"):
        calibration.fit_isotonic(audited_df)


def test_calibration_handles_empty_input(spark, idle):
    scores_df = spark.createDataFrame([(0.5, 1)], "risk_score_high double, outcome int")
    isotonic_model = calibration.fit_isotonic(scores_df.limit(0))
    assert to_sorted_tuples(
        calibration.with_calibrated_score(scores_df, isotonic_model)
    ) == [(0.5, 1, None)]
    assert jobs.sigmoid_calibration(spark, idle).isEmpty()


def test_sigmoid_calibration_is_optimal(spark, data):
    assert_optimal_sigmoids(
        jobs.sigmoid_calibration(spark, data), load_audited_cases(data)
    )


def test_sigmoid_calibration_handles_degenerate_models(spark):
    rows = [
        *(("flat", 0.1, outcome) for outcome in (0, 0, 1)),
        *(("separated", score, int(score > 0.5)) for score in [0.0] * 300 + [1.0]),
        *(("narrow", 0.3 + i * 1e-5, i % 3 // 2) for i in range(20)),
        *(("no highs", i / 10, 0) for i in range(10)),
        ("single", 0.9, 1),
    ]
    fitted_df = calibration.fit_sigmoids(
        spark.createDataFrame(rows, "model string, risk_score_high double, outcome int")
    )
    assert_optimal_sigmoids(
        fitted_df, pd.DataFrame(rows, columns=["model", "score", "outcome"])
    )
    assert to_sorted_tuples(
        fitted_df.where("model IN ('flat', 'single')"), "slope"
    ) == [(0,), (0,)]


def test_macro_f1_includes_absent_class_in_report_but_not_leaderboard(spark):
    rows = [
        ("m", "low", "low", 0.1),
        ("m", "low", "high", 0.6),
        ("m", "high", "high", 0.6),
    ]
    cases_df = spark.createDataFrame(
        rows, ["model", "true_risk_label", "predicted_risk_label", "risk_score_high"]
    )
    assert dict(
        to_sorted_tuples(
            metrics.compute_classification_report(cases_df), "class_name", "f1_score"
        )
    )["macro avg"] == pytest.approx(4 / 9)
    assert to_sorted_tuples(
        metrics.build_leaderboard(cases_df), "macro_f1", "pr_auc_high"
    ) == [pytest.approx((2 / 3, 1 / 2))]


def test_leaderboard_is_published(spark, awkward, tmp_path):
    leaderboard_df = jobs.model_leaderboard(spark, awkward, str(tmp_path))
    outputs = Outputs(spark, str(tmp_path))
    assert_same_rows(outputs.report("logged_model_comparison").read(), leaderboard_df)
    assert (
        outputs.document("logged_model_metrics").read()["selected_model"]
        == leaderboard_df.where("selected").first().model
    )


def test_approx_percentiles_are_observed_scores_within_rank_tolerance(spark, data):
    scores_by_run = (
        pd.read_parquet(f"{data}/score_log.parquet")
        .groupby(["model", "run_date"])
        .risk_score_high
    )
    result = score_quantiles_approx(spark, data).collect()
    assert len(result) == scores_by_run.ngroups
    for row in result:
        scores = np.sort(scores_by_run.get_group((row.model, row.run_date)))
        assert (row.users, row.min_score, row.max_score) == (
            len(scores),
            scores[0],
            scores[-1],
        )
        for percentile in (50, 90, 96, 99):
            within_tolerance = (
                np.abs(np.arange(1, len(scores) + 1) - percentile * len(scores) / 100)
                <= 0.001 * len(scores) + 1
            )
            assert row[f"p{percentile}"] in scores[within_tolerance]


@pytest.mark.parametrize("tables", ["awkward", "large"])
def test_approx_active_users_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sessions = pd.read_parquet(f"{data_dir}/play_sessions.parquet")[
        ["user_id", "session_start", "channel"]
    ].dropna()
    daily_users = (
        sessions.groupby(["channel", sessions.session_start.dt.date])
        .user_id.agg(list)
        .to_dict()
    )
    result = active_users_approx(spark, data_dir).collect()
    assert {(row.channel, row.session_date): row.sessions for row in result} == {
        k: len(v) for k, v in daily_users.items()
    }
    for row in result:
        for days in (1, 7, 30):
            users = set().union(
                *(
                    daily_users.get((row.channel, row.session_date - timedelta(n)), [])
                    for n in range(days)
                )
            )
            assert row[f"active_users_{days}d"] == pytest.approx(len(users), rel=0.05)
