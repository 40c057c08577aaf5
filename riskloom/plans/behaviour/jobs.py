"""Loss patterns and the use of protection tools."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import losses, protection
from riskloom.operators.windows import get_latest_session_start
from riskloom.sources.tables import Inputs


def loss_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sessions that started within 24 hours of a losing session, alongside the flag reported by the source."""
    return losses.match_previous_losing_session(
        Inputs(spark, data_dir)["play_sessions"]
    )


def loss_chasing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of losing sessions at most a day apart, with total losses and deposits per streak."""
    return losses.find_losing_streaks(Inputs(spark, data_dir)["play_sessions"])


def loss_concentration(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Measure whether each user's recent losses are evenly distributed or concentrated in a few days."""
    return losses.compute_loss_concentration(
        Inputs(spark, data_dir)["play_sessions"], days
    )


def protection_state_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive limits and breaks from the event log as of the latest session, and reconcile with the stored flags."""
    inputs = Inputs(spark, data_dir)
    accounts, sessions, audit = inputs.raw()
    return protection.compute_protection_state(
        inputs["account_events"], accounts, audit, get_latest_session_start(sessions)
    )


def intervention_effect(
    spark: SparkSession, data_dir: str, days: int = 14
) -> DataFrame:
    """Compare activity before and after each care message, and flag whether a limit or break followed."""
    inputs = Inputs(spark, data_dir)
    return protection.compute_message_effects(
        inputs["account_events"], inputs["play_sessions"], days
    )
