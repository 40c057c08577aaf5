import csv
from datetime import timedelta
from pathlib import Path

import pytest

from riskloom.domain import InputError
from riskloom.operators.scores import get_latest_live_scores
from riskloom.plans.dashboard import jobs as dashboard
from riskloom.plans.explanation import jobs as explanation
from riskloom.plans.intervention import jobs
from riskloom.sources.outputs import Outputs
from tests.awkward import SHARED_ACCOUNT, generate_edge_case_tables
from tests.compare import assert_same_rows, run_reference_sql, to_sorted_tuples
from tests.tables import (
    LAST_RUN_DATE,
    POLICIES,
    make_accounts,
    append_table_file,
    score,
    write_tables,
)


def test_jobs_list_all_missing_inputs(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, user_accounts=[], play_sessions=[], intervention_policies=POLICIES
    )
    with pytest.raises(InputError, match="score_log, attribution_log, driver_phrases"):
        jobs.recommend_interventions(spark, data_dir)
    with pytest.raises(InputError, match="model_leaves, score_log, driver_phrases"):
        explanation.explain_saved_model(spark, data_dir)


def test_incremental_alert_register_merge_matches_full_rebuild(
    spark, awkward, tmp_path
):
    for weeks_ago in (5, 4, 4, 2, 1, 0, 2):
        end_date = str(LAST_RUN_DATE - timedelta(weeks=weeks_ago))
        register_df = jobs.alert_register_merge(spark, awkward, str(tmp_path), end_date)
    assert_same_rows(register_df, run_reference_sql("alert_register_merge", awkward))
    assert Outputs(spark, str(tmp_path)).table("alert_register").version() == 5


def test_suppression_list_is_fully_overwritten(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, user_accounts=make_accounts("a", "b"), intervention_policies=POLICIES
    )
    outputs = Outputs(spark, str(tmp_path / "out"))
    for run_scores in (
        [score("a", "high", 1), score("b", "medium", 1)],
        [score("a", "low", anomaly_score=0.5)],
    ):
        append_table_file(tmp_path, "score_log", run_scores)
        jobs.campaign_suppression_list(spark, data_dir, outputs.folder)
    previous_run_date = LAST_RUN_DATE - timedelta(weeks=1)
    assert to_sorted_tuples(outputs.table("campaign_suppression_list").read()) == [
        ("b", previous_run_date, previous_run_date, 0)
    ]


def test_explanation_job_publishes_global_importance(spark, awkward, tmp_path):
    explanation.explain_saved_model(spark, awkward, str(tmp_path))
    published = (
        Outputs(spark, str(tmp_path))
        .report("global_importance")
        .read()
        .orderBy("importance_rank")
        .collect()
    )
    attributions = run_reference_sql("tree_attributions", awkward).to_pandas()
    expected = (
        attributions.contribution.abs()
        .groupby(attributions.feature)
        .mean()
        .sort_values(ascending=False)
    )
    assert [row.feature for row in published] == list(expected.index)
    assert [row.mean_abs_contribution for row in published] == pytest.approx(
        list(expected)
    )


def test_overview_skips_publishing_when_inputs_are_missing(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path,
        score_log=[score("a", "high")],
        user_accounts=[],
        intervention_policies=POLICIES,
    )
    overview_df = dashboard.dashboard_overview(spark, data_dir, str(tmp_path / "out"))
    assert to_sorted_tuples(overview_df, "users", "alerts", "high_share") == [
        (1, 1, 1.0)
    ]
    assert (
        "user_accounts, attribution_log" in caplog.text
        and not (tmp_path / "out").exists()
    )


def test_alert_monitor_page_applies_filters(spark, tmp_path):
    anomalous_score = score("odd", "low", anomaly_score=1.0)
    scores = [
        score("web", "high"),
        score("shop", "medium"),
        score("none", "high"),
        anomalous_score,
    ]
    tables = {
        "score_log": scores,
        "intervention_policies": POLICIES,
        "attribution_log": [],
        "driver_phrases": [],
    }
    users = make_accounts("web", "odd", channel_preference="online") + make_accounts(
        "shop", channel_preference="retail"
    )

    def get_page_user_ids(user_accounts: list[dict], **filters) -> list[str]:
        data_dir = write_tables(
            tmp_path / str(len(user_accounts)), user_accounts=user_accounts, **tables
        )
        page_df = dashboard.alert_monitor_page(spark, data_dir, **filters)
        return [
            user_id
            for _, user_id in to_sorted_tuples(page_df, "page_position", "user_id")
        ]

    assert get_page_user_ids(users) == ["web", "shop"]
    assert get_page_user_ids(users, levels=[], channels=[]) == [
        "none",
        "web",
        "shop",
        "odd",
    ]
    assert get_page_user_ids(users, levels=[], channels=["online"], min_score=0.8) == [
        "web"
    ]
    assert get_page_user_ids([], page_size=2) == ["none", "web"]


def test_case_file_lists_sessions_of_requested_user_in_order(
    spark, awkward, like_a_cluster
):
    user_sessions = [
        row
        for row in generate_edge_case_tables()["play_sessions"]
        if row["user_id"] == SHARED_ACCOUNT
    ]
    user_sessions.sort(
        key=lambda row: (
            row["session_start"] is None,
            str(row["session_start"]),
            row["session_id"],
        )
    )
    case_file_df = dashboard.user_case_file(spark, awkward, SHARED_ACCOUNT)
    expected = [
        (session_number, row["session_id"])
        for session_number, row in enumerate(user_sessions, 1)
    ]
    assert to_sorted_tuples(case_file_df, "session_number", "session_id") == expected


def test_single_user_profile_matches_filtered_full_output(spark, awkward):
    profile_df = dashboard.user_profile(spark, awkward, "U020")
    assert_same_rows(
        profile_df, dashboard.user_profile(spark, awkward).where("user_id = 'U020'")
    )
    assert profile_df.select("section").distinct().count() == 3
