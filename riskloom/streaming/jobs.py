"""Streaming jobs over the input folders. Each updates an output table and returns it after processing available input.

No watermarks are used, so late data still updates the result. When restarted with the same `output_dir`, a job resumes
from its checkpoint with exactly-once semantics. `files_per_batch` limits the micro-batch size. If `every` is set to a
trigger interval such as '1 minute', the job keeps running instead of returning.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.clock import date_of, timestamp_sql
from riskloom.operators import activity, alert_history, features, feed, losses
from riskloom.operators.scores import get_live_score_history, join_policies
from riskloom.operators.sizing import estimate_task_count
from riskloom.operators.windows import collect_distinct_dates, filter_by_dates
from riskloom.sources.outputs import Outputs, ParquetTable
from riskloom.sources.tables import Inputs
from riskloom.streaming.history import (
    SessionBatch,
    read_previous_batches,
    append_to_history,
)
from riskloom.streaming.rule_labels import LABEL_COLUMNS, RuleLabelUpdater
from riskloom.streaming.sinks import (
    build_append_writer,
    run_streaming_queries,
    cache_batch,
    build_foreach_batch_writer,
    merge_idempotent,
    build_upsert_writer,
)

_AUDIT_COLUMNS = (
    "user_id",
    "run_date",
    "predicted_risk_label",
    "risk_score_high",
    "policy_key",
    "recommended_action",
)


def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each session in the feed and quarantine invalid lines.

    The state store tracks the latest version by session ID, so a micro-batch never reads the target table.
    """
    outputs = Outputs(spark, output_dir)
    lines_df = Inputs(spark, data_dir).stream("session_feed", files_per_batch)
    latest_df = feed.newest_versions(feed.good_rows(lines_df))
    target_table = outputs.table("feed_sessions")
    quarantine_writer = build_append_writer(
        feed.bad_lines(lines_df), outputs.table("feed_quarantine")
    )
    run_streaming_queries(
        spark,
        build_upsert_writer(latest_df, target_table, ["session_id"]),
        quarantine_writer,
        every=every,
    )
    return _read_table_or_empty(target_table, latest_df)


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain totals per date, channel and product, counting each session once on its start date."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    history_table = outputs.table("counted_sessions", "session_date")
    target_table = outputs.table("daily_totals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct()
        # Duplicates of a session are identical, so only the batch's date partitions need checking.
        if (history_df := read_previous_batches(history_table, batch_id)) is not None:
            new_df = new_df.join(
                filter_by_dates(history_df, collect_distinct_dates(batch_df)),
                "session_id",
                "left_anti",
            )
        with cache_batch(new_df):
            append_to_history(
                history_table, new_df.select("session_id", "session_date"), batch_id
            )
            merge_idempotent(
                target_table,
                activity.daily_totals(new_df),
                activity.DAILY_GROUP_KEYS,
                activity.merge_daily_totals,
                batch_id,
            )

    sessions = _add_session_date(inputs.stream("play_sessions", files_per_batch))
    sum_columns = ("amount_wagered", "net_loss", "deposit_amount", "night_session")
    run_streaming_queries(
        spark,
        build_foreach_batch_writer(
            sessions.select("session_id", *activity.DAILY_GROUP_KEYS, *sum_columns),
            process_batch,
            target_table,
        ),
        every=every,
    )
    return _read_table_or_empty(target_table, activity.daily_totals(sessions))


def stream_trailing_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each user's sliding seven-day totals and return the windows that meet the rule's minimum thresholds.

    Session counts only increase, but a late-arriving win can drop a window back below the monetary threshold. The
    window then stays in the table with `passing` set to false.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    history_table = outputs.table("trailing_activity_history", "session_date")
    target_table = outputs.table("trailing_activity")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session_batch = SessionBatch(batch_df, batch_id, history_table)
        nearby_df = session_batch.surroundings(activity.WINDOW_DAYS - 1)
        num_partitions = estimate_task_count(nearby_df)
        # Duplicates share a user and date, so one shuffle serves both deduplication and the daily aggregation.
        windows_df = activity.find_active_windows(
            nearby_df.repartition(num_partitions, "user_id", "session_date").distinct(),
            num_partitions,
        )
        updates_df = session_batch.affected(
            windows_df, "window_start", activity.WINDOW_DAYS
        )
        target_table.upsert(updates_df, ["user_id", "window_start"], batch_id=batch_id)

    sessions = _add_session_date(
        losses.filter_attributable_sessions(
            inputs.stream("play_sessions", files_per_batch)
        )
    )
    projected_df = sessions.select(
        "session_id", "user_id", "session_date", "net_loss", "deposit_amount"
    )
    run_streaming_queries(
        spark,
        build_foreach_batch_writer(projected_df, process_batch, target_table),
        every=every,
    )
    return (
        _read_table_or_empty(target_table, activity.find_active_windows(projected_df))
        .filter("passing")
        .drop("passing")
    )


def stream_alert_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each user's current alert status and action, and log every score whose policy requires an audit."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    scores_df = join_policies(
        get_live_score_history(inputs.stream("score_log", files_per_batch)),
        inputs["intervention_policies"],
    )
    status_df = alert_history.current_status(scores_df)
    target_table = outputs.table("alert_status")
    audit_writer = build_append_writer(
        scores_df.filter("audit_required = 1").select(*_AUDIT_COLUMNS),
        outputs.table("audit_log"),
    )
    run_streaming_queries(
        spark,
        build_upsert_writer(status_df, target_table, ["user_id"]),
        audit_writer,
        every=every,
    )
    return _read_table_or_empty(target_table, status_df)


def stream_loss_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the sessions started within a day of a loss. A late-arriving loss adds or corrects later returns."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    history_table, target_table = (
        outputs.table(name, "session_date")
        for name in ("loss_return_history", "loss_returns")
    )

    def find_loss_returns(
        sessions: DataFrame, hot_keys: list[str] | None = None
    ) -> DataFrame:
        returns_df = losses.match_previous_losing_session(sessions, hot_keys).filter(
            "is_return = 1"
        )
        return _add_session_date(returns_df.drop("is_return", "reported_return"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A return at the edge of the date range can be missed, but it is already stored. There are no false positives.
        session_batch = SessionBatch(batch_df, batch_id, history_table)
        updates_df = find_loss_returns(session_batch.surroundings(days=1))
        if target_table.exists():
            existing_df = session_batch.near(target_table.read(), days=1)
            updates_df = updates_df.join(
                existing_df, ["session_id", "previous_loss_start"], "left_anti"
            ).select(updates_df.columns)
        target_table.upsert(
            updates_df, ["session_date", "session_id"], batch_id=batch_id
        )

    sessions = _add_session_date(
        losses.filter_attributable_sessions(
            inputs.stream("play_sessions", files_per_batch)
        )
    )
    projected_df = sessions.select(
        "session_id",
        "user_id",
        "session_start",
        "session_date",
        "net_loss",
        "after_loss_return",
    )
    run_streaming_queries(
        spark,
        build_foreach_batch_writer(projected_df, process_batch, target_table),
        every=every,
    )
    return _read_table_or_empty(
        target_table, find_loss_returns(projected_df, hot_keys=[])
    ).drop("session_date")


def stream_rule_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each user's rule score and label as of the latest session start seen so far.

    The state store holds each user's totals per window. A micro-batch adds its own sessions and adjusts for those that
    cross a window boundary as the cutoff advances. It reads no other sessions and relabels only the affected users. If
    accounts or audit profiles have changed at startup, the first micro-batch applies the inserts and updates.
    """
    inputs = Inputs(spark, data_dir)
    unused_columns = (
        "session_id",
        "channel",
        "product_type",
        "amount_won",
        "num_bets",
        "received_at",
    )
    sessions = _add_session_date(inputs.stream("play_sessions", files_per_batch)).drop(
        *unused_columns
    )
    updater = RuleLabelUpdater(
        sessions, inputs, Outputs(spark, output_dir), files_per_batch
    )
    updater.run(every)
    labels_df = (
        updater.labels.read()
        if updater.labels.exists()
        else features.rule_labels(*inputs.raw())
    )
    return labels_df.selectExpr(
        "user_id", f"{timestamp_sql(updater.cutoff())} AS cutoff", *LABEL_COLUMNS
    )


def _read_table_or_empty(table: ParquetTable, template_df: DataFrame) -> DataFrame:
    """Read the table, or return an empty DataFrame with the schema of `template_df` if no input has arrived yet."""
    return (
        table.read()
        if table.exists()
        else table.spark.createDataFrame([], template_df.schema)
    )


def _add_session_date(sessions: DataFrame) -> DataFrame:
    return sessions.filter("session_start IS NOT NULL").withColumn(
        "session_date", date_of("session_start")
    )
