"""Incrementally compute rule labels from a session stream using two chained queries.

Every window ends at the latest session start seen so far, so one user's session advances the windows of all users. The
first query computes each micro-batch's deltas: it adds the new sessions to their windows and adjusts for sessions that
cross a window boundary. The second keeps each user's totals in the state store and relabels only users with a delta.
The cost of a micro-batch therefore scales with neither the number of users nor the length of their history.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.clock import epoch_seconds, parse_timestamp
from riskloom.operators import features, refresh
from riskloom.operators.windows import get_latest_session_start
from riskloom.sources.outputs import Outputs
from riskloom.sources.tables import Inputs
from riskloom.streaming.sinks import (
    StreamStagingArea,
    run_streaming_queries,
    build_foreach_batch_writer,
    is_batch_committed,
    build_upsert_writer,
)

LABEL_COLUMNS = (
    "sessions_7d",
    "sessions_30d",
    "net_loss_7d",
    "deposit_amount_7d",
    "risk_score_rule",
    "risk_label",
)


class RuleLabelUpdater:
    """Maintain the `labels` table from a stream of `sessions` with non-null `session_start` and `session_date`."""

    def __init__(
        self,
        sessions: DataFrame,
        inputs: Inputs,
        outputs: Outputs,
        files_per_batch: int | None,
    ):
        self.sessions = sessions.withColumn(
            "start_second", epoch_seconds("session_start")
        )
        self.inputs = inputs
        self.files_per_batch = files_per_batch
        self.history = outputs.table(
            "rule_label_history", "session_date", sorted_by=["start_second"]
        )
        self.labels = outputs.table("rule_labels")
        self.relay = StreamStagingArea(outputs.spark, f"{outputs.folder}/rule_changes")
        self.accounts_state = inputs.state("user_accounts", "audit_profiles")
        self.edited_accounts = None

    def cutoff(self) -> datetime | None:
        return parse_timestamp(self.history.notes().get("cutoff"))

    def run(self, trigger_interval: str | None) -> None:
        spark = self.inputs.spark
        if self.history.notes().get("accounts") != self.accounts_state:
            self.edited_accounts = self._edited_accounts()
        deltas_writer = build_foreach_batch_writer(
            self.sessions, self._pass_on_changes, self.history
        )
        if trigger_interval:
            run_streaming_queries(
                spark, deltas_writer, self._second_step(), every=trigger_interval
            )
        else:
            run_streaming_queries(spark, deltas_writer)
            run_streaming_queries(spark, self._second_step())

    def _edited_accounts(self) -> DataFrame:
        accounts_df = self.inputs["user_accounts"]
        audit_df = self.inputs.optional("audit_profiles")
        if self.history.exists():
            # Drain pending deltas first, so the labels table reflects the account values in the state store.
            run_streaming_queries(self.inputs.spark, self._second_step())
            changed_df = features.find_changed_accounts(
                accounts_df, audit_df, self.labels.read()
            )
            accounts_df = accounts_df.join(changed_df, "user_id", "left_semi")
        return features.add_cancelled_limit_flag(
            accounts_df.select("user_id"), audit_df
        )

    def _pass_on_changes(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.history, batch_id):
            return
        old_cutoff = self.cutoff()
        accounts_fingerprint = self.history.notes().get("accounts")
        cutoff = max(
            filter(
                None,
                [
                    old_cutoff,
                    get_latest_session_start(batch_df.select("session_start")),
                ],
            ),
            default=None,
        )
        deltas = [refresh.rule_totals(batch_df, cutoff)]
        if old_cutoff and cutoff > old_cutoff:
            crossed_boundary_df = refresh.swept_sessions(
                self.history.read(), features.RULE_WINDOWS, old_cutoff, cutoff
            )
            deltas += [
                refresh.rule_totals(crossed_boundary_df, old_cutoff, sign=-1),
                refresh.rule_totals(crossed_boundary_df, cutoff),
            ]
        deltas = reduce(DataFrame.union, deltas)
        if self.edited_accounts is not None:
            account_updates_df = refresh.account_versions(
                self.edited_accounts, batch_id
            )
            deltas = deltas.unionByName(account_updates_df, allowMissingColumns=True)
        # Write all of a user's deltas to one file, so a label is never computed from a partial update.
        if self.relay.send(deltas.repartition("user_id"), batch_id):
            self.edited_accounts, accounts_fingerprint = None, self.accounts_state
        self.history.append(
            batch_df, batch_id=batch_id, cutoff=cutoff, accounts=accounts_fingerprint
        )

    def _second_step(self) -> DataStreamWriter:
        labels_df = refresh.labels_of_rule_changes(
            self.relay.stream(refresh.RULE_CHANGES, self.files_per_batch)
        )
        return build_upsert_writer(
            labels_df.select("user_id", "cancelled_limit_recently", *LABEL_COLUMNS),
            self.labels,
            ["user_id"],
        )
