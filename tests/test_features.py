from datetime import datetime, timedelta

import pytest

from riskloom.domain import PRODUCTS, InputError
from riskloom.functions import display
from riskloom.operators import features, profiles, windows
from riskloom.plans.features import jobs
from riskloom.sources.outputs import Outputs
from tests.compare import assert_same_rows, run_reference_sql, to_sorted_tuples
from tests.tables import CUTOFF, make_accounts, frame, make_session, write_tables


def compute_features_by_user(spark, users, sessions, audit=None, **options) -> dict:
    audit = audit and frame(spark, "audit_profiles", audit)
    input_dfs = frame(spark, "user_accounts", users), frame(
        spark, "play_sessions", [make_session(None), *sessions]
    )
    return {
        row.user_id: row
        for row in features.compute_user_features(
            *input_dfs, audit, **options
        ).collect()
    }


def test_windows_exclude_start_and_include_end(spark):
    offsets = [(0, 0), (7, -1), (7, 0), (30, 0), (97, -1), (97, 0)]
    sessions = [make_session("a", days, seconds) for days, seconds in offsets]
    user = compute_features_by_user(spark, make_accounts("a"), sessions)["a"]
    assert [user[f"sessions_{window}"] for window in windows.WINDOWS] == [2, 3, 3, 3, 4]
    assert [user[f"active_days_{window}"] for window in windows.WINDOWS] == [
        2,
        2,
        2,
        3,
        3,
    ]


def test_features_for_never_active_new_and_inactive_users(spark):
    users = make_accounts("never", "new") + make_accounts("quiet", limit_configured=1)
    sessions = [
        make_session("new", 1, amount_wagered=5.0, net_loss=5.0),
        make_session("quiet", 30),
    ]
    features_by_user = compute_features_by_user(spark, users, sessions)
    assert (
        features_by_user["never"].days_since_last_session,
        features_by_user["never"].net_loss_30d,
    ) == (999, 0)
    assert [features_by_user["new"][ratio] for ratio in features.RATIO_COLUMNS] == [
        10,
        10,
        0,
        10,
    ]
    assert [features_by_user["quiet"][ratio] for ratio in features.RATIO_COLUMNS] == [
        0,
        0,
        0,
        0,
    ]
    assert {
        user_id: row.cooling_off_used for user_id, row in features_by_user.items()
    } == {"never": 0, "new": 0, "quiet": 1}


def test_labels_change_exactly_at_thresholds(spark):
    sessions = [
        *(make_session("night", 20, night_session=int(i < 3)) for i in range(10)),
        make_session("long", 20, session_duration_min=120),
        *(
            make_session("both", 20, session_duration_min=60, after_loss_return=1)
            for _ in range(2)
        ),
    ]
    audit = [
        {"user_id": "both", "synthetic_profile": "low", "cancelled_limit_recently": 1}
    ]
    features_by_user = compute_features_by_user(
        spark, make_accounts("night", "long", "both"), sessions, audit
    )
    assert {
        user_id: (row.risk_score_rule, row.risk_label)
        for user_id, row in features_by_user.items()
    } == {
        "night": (1.0, "low"),
        "long": (1.5, "medium"),
        "both": (6.0, "high"),
    }


def test_sessions_after_cutoff_are_ignored(spark):
    sessions = [make_session("a", 1), make_session("a", 12)]
    user = compute_features_by_user(
        spark, make_accounts("a"), sessions, cutoff=CUTOFF - timedelta(days=10)
    )["a"]
    assert (user.sessions_7d, user.sessions_30d, user.days_since_last_session) == (
        1,
        1,
        2,
    )


@pytest.mark.parametrize("products", [64, 65, 200])
def test_switch_counts_are_exact_for_any_product_cardinality(spark, tmp_path, products):
    games = [f"game {i % products}" if i % 9 else PRODUCTS[i % 5] for i in range(900)]
    sessions = [
        make_session("ab"[i % 7 == 0], i % 110, product_type=game, channel="web")
        for i, game in enumerate(games)
    ]
    data_dir = write_tables(
        tmp_path, user_accounts=make_accounts("a", "b", "c"), play_sessions=sessions
    )
    assert_same_rows(
        jobs.window_measures(spark, data_dir),
        run_reference_sql("window_measures", data_dir),
    )


def test_recency_is_unaffected_by_dst_transition(spark):
    start_times = {
        "a": datetime(2026, 3, 29, 2, 30),
        "b": datetime(2026, 3, 29, 14, 30),
    }
    sessions_df = frame(
        spark,
        "play_sessions",
        [
            make_session(user, session_start=start)
            for user, start in start_times.items()
        ],
    )
    recency_df = features.compute_recency(
        frame(spark, "user_accounts", make_accounts("a")), sessions_df
    )
    assert to_sorted_tuples(recency_df) == [
        ("a", start_times["b"], start_times["a"], 0.5)
    ]


def test_window_measures_use_single_scan_and_codegen(spark, small, capsys):
    jobs.window_measures(spark, small).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("play_sessions.parquet") == 1
    assert not any(
        token in plan
        for token in ("Expand", "ObjectHashAggregate", "SortAggregate", "session_id")
    )


def test_feature_jobs_scan_sessions_once_excluding_cutoff_lookup(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = frame(
        spark,
        "play_sessions",
        [make_session("a", i % 20, product_type=f"game {i}") for i in range(100)],
    )
    users_df = frame(spark, "user_accounts", make_accounts("a"))
    sessions_df = source_df.mapInArrow(count_rows, source_df.schema)
    for expected_scans, job in [
        (
            1,
            lambda: features.compute_user_features(
                users_df, sessions_df, cutoff=CUTOFF
            ),
        ),
        (1, lambda: windows.compute_measures_as_of(users_df, sessions_df, CUTOFF)),
        (2, lambda: features.compute_user_features(users_df, sessions_df)),
    ]:
        rows_read.value = 0
        job().collect()
        assert rows_read.value == expected_scans * 100


def test_feature_validation_rejects_missing_columns_and_target_leakage(spark, small):
    features_df = jobs.build_user_features(spark, small)
    assert len(features_df.columns) == 94
    with pytest.raises(InputError, match="net_loss_7d, risk_label"):
        features.validate_feature_columns(features_df.drop("risk_label", "net_loss_7d"))
    with pytest.raises(InputError, match="synthetic_profile"):
        features.validate_feature_columns(
            features_df.selectExpr("*", "'low' AS synthetic_profile")
        )


def test_written_summary_is_rounded(spark, small, tmp_path):
    summary_df = jobs.feature_summary(spark, small, str(tmp_path))
    written_df = Outputs(spark, str(tmp_path)).report("feature_summary").read()
    assert to_sorted_tuples(written_df, "user_share") == [
        (round(share, 4),) for (share,) in to_sorted_tuples(summary_df, "user_share")
    ]


def test_backfill_overwrites_only_requested_snapshot(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_dir = write_tables(
        tmp_path / "first",
        user_accounts=make_accounts("a"),
        play_sessions=[make_session("a")],
    )
    jobs.weekly_label_backfill(spark, initial_dir, output_dir, weeks=3)
    corrected_sessions = [make_session("a"), make_session("a"), make_session("a", 8)]
    corrected_dir = write_tables(
        tmp_path / "second",
        user_accounts=make_accounts("a"),
        play_sessions=corrected_sessions,
    )
    jobs.weekly_label_backfill(
        spark, corrected_dir, output_dir, weeks=1, until=str(CUTOFF - timedelta(days=7))
    )
    stored_df = Outputs(spark, output_dir).table("weekly_labels").read()
    expected = [
        (CUTOFF - timedelta(days=14), 0),
        (CUTOFF - timedelta(days=7), 1),
        (CUTOFF, 1),
    ]
    assert to_sorted_tuples(stored_df, "cutoff", "sessions_7d") == expected


@pytest.mark.parametrize(
    ("show", "pattern"),
    [
        (display.format_integer, "{:.0f}"),
        (display.format_two_decimals, "{:.2f}"),
        (display.format_three_decimals, "{:.3f}"),
        (display.format_thousands, "{:_.0f}"),
        (display.format_euros, "{:_.0f} €"),
        (display.format_percent, "{:.1%}"),
    ],
)
def test_display_formats_match_python_formatting(spark, show, pattern):
    values = sorted(
        [i / 2_000 for i in range(-6_000, 6_000)] + [1234.5, -1235.5, 1e7 + 0.5]
    )
    values_df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "value double"
    )
    formatted_df = values_df.select("value", show("value"))
    assert to_sorted_tuples(formatted_df) == [
        (None, "-"),
        *((value, pattern.format(value).replace("_", ".")) for value in values),
    ]


def test_profile_card_includes_only_available_metrics(spark):
    partial_df = spark.createDataFrame(
        [("a", -0.3, 1)],
        "user_id string, net_loss_7d double, cancelled_limit_recently int",
    )
    assert to_sorted_tuples(
        profiles.build_card_rows(partial_df), "metric_order", "display_value"
    ) == [(1, "-0 €"), (2, "Sí")]
