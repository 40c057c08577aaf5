"""Run the end-to-end pipeline as a single job."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.domain import InputError
from riskloom.functions.clock import parse_date
from riskloom.operators.interventions import DUTIES
from riskloom.plans import stages
from riskloom.plans.feature_source import is_incrementally_refreshed
from riskloom.sources.outputs import Outputs
from riskloom.sources.tables import Inputs

log = logging.getLogger(__name__)

RESULT_COLUMNS = (
    "user_id",
    "true_risk_label",
    "predicted_risk_label",
    "risk_score_high",
    "anomaly_flag",
    "main_drivers",
    "recommended_action",
    *DUTIES.values(),
    "operational_priority_score",
    "alert_required",
    "queue_position",
)

# Maps each stage to its main output table and its input tables.
_STAGES = {
    "features": ("features", ("user_accounts", "play_sessions", "audit_profiles")),
    "training": ("predictions", ()),
    "explanation": ("top_drivers", ("driver_phrases",)),
    "intervention": ("recommendations", ("intervention_policies",)),
}


def risk_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    run_date: str | None = None,
) -> DataFrame:
    """Run incomplete stages in order, and return each user's prediction, action and queue position.

    Rerunning with the same `output_dir` skips completed stages whose inputs are unchanged; a new `run_date` starts a
    new run in that directory. Scores are logged under `run_date`, which defaults to today on the first run. Passing a
    `stage` (features, training, explanation or intervention) runs only that stage, even if already complete, returns
    its main table and invalidates downstream stages.

    Features written to `output_dir` by `build_user_features` are reused if a later stage is requested or the sessions
    are missing. Features written by `incremental_feature_refresh` are always reused.
    """
    if stage is not None and stage not in _STAGES:
        raise InputError(f"Unknown stage {stage}; the stages are {', '.join(_STAGES)}")
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    effective_date = (
        parse_date(run_date) or _read_current_run_date(outputs) or date.today()
    )
    pipeline = {
        "features": partial(stages.run_feature_stage, inputs, outputs),
        "training": partial(
            stages.run_training_stage, outputs, run_date=effective_date
        ),
        "explanation": partial(stages.run_explanation_stage, inputs, outputs),
        "intervention": partial(stages.run_intervention_stage, inputs, outputs),
    }

    # A completion marker is written after all of a stage's outputs. It records the stage's input state and the main
    # table versions up to that stage, so a change to any of them, by this job or another, invalidates the marker.
    state = {"run_date": str(effective_date)}
    for name, run_stage in pipeline.items():
        marker, (output_table, input_tables) = (
            outputs.document(f"stages/{name}"),
            _STAGES[name],
        )
        state[output_table] = outputs.table(output_table).version()
        if name == "features" and _has_precomputed_features(inputs, outputs, stage):
            continue
        state["inputs"] = inputs.state(*input_tables)
        if stage != name and marker.exists() and marker.read() == state:
            log.info("Keeping stage %s of the run of %s", name, effective_date)
            continue
        if stage not in (None, name):
            raise InputError(
                f"Stage {stage} needs stage {name}, which has not finished"
            )
        log.info("Running stage %s", name)
        marker.restore(0)
        result = run_stage()
        state[output_table] = outputs.table(output_table).version()
        outputs.document("stages/run").write({"run_date": effective_date})
        marker.write(state)
        if stage == name:
            return result

    queue_positions = outputs.table("alerts").read().select("user_id", "queue_position")
    return (
        outputs.table("recommendations")
        .read()
        .join(queue_positions, "user_id", "left")
        .select(*RESULT_COLUMNS)
    )


def _has_precomputed_features(
    inputs: Inputs, outputs: Outputs, stage: str | None
) -> bool:
    table = outputs.table("features")
    if stage == "features" or not table.exists():
        return False
    return bool(
        stage or is_incrementally_refreshed(table) or inputs.missing("play_sessions")
    )


def _read_current_run_date(outputs: Outputs) -> date | None:
    run_metadata = outputs.document("stages/run")
    return (
        parse_date(run_metadata.read()["run_date"]) if run_metadata.exists() else None
    )
