"""Data quality checks on the raw tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.domain import CHANNELS, LABELS
from riskloom.functions.clock import date_of, night_flag
from riskloom.functions.money import to_cents
from riskloom.sources.schemas import SCHEMAS

AGE_BANDS = ("18-25", "26-35", "36-45", "46-55", "56-65", "65+")

# Each rule maps to a SQL predicate that is true for rows that violate it.
SESSION_RULES = {
    "missing_user": "user_id IS NULL",
    "missing_start": "session_start IS NULL",
    "bad_channel": f"channel NOT IN {CHANNELS}",
    "short_duration": "session_duration_min < 5",
    "no_bets": "num_bets < 1",
    "negative_amount": "least(amount_wagered, amount_won, avg_bet_amount, deposit_amount) < 0",
    "missing_amount": "amount_wagered IS NULL OR net_loss IS NULL OR deposit_amount IS NULL",
}
ACCOUNT_RULES = {
    "missing_value": " OR ".join(
        f"{column} IS NULL" for column in SCHEMAS["user_accounts"]
    ),
    "bad_channel": f"channel_preference NOT IN {CHANNELS}",
    "bad_age_band": f"age_band NOT IN {AGE_BANDS}",
}
# These rules are evaluated after a left join to the accounts table.
SESSION_ACCOUNT_RULES = {
    "unknown_user": "user_id IS NOT NULL AND has_account IS NULL",
    "before_registration": "session_date < registration_date",
}
AUDIT_RULES = {
    "unknown_user": "user_id IS NOT NULL AND has_account IS NULL",
    "bad_label": f"synthetic_profile IS NULL OR synthetic_profile NOT IN {LABELS}",
}

_PROFILE_MEAN_COLUMNS = {
    "avg_wagered": "amount_wagered",
    "avg_net_loss": "net_loss",
    "avg_duration": "session_duration_min",
    "night_ratio": "night_session",
    "after_loss_return_ratio": "after_loss_return",
    "avg_deposit_amount": "deposit_amount",
}


def count_rule_violations(
    accounts_df: DataFrame, sessions_df: DataFrame, audit_df: DataFrame
) -> DataFrame:
    """Count the checked and failed rows for every table and rule."""
    account_lookup_df = accounts_df.selectExpr(
        "user_id", "registration_date", "true AS has_account"
    )
    user_days_df = sessions_df.groupBy(
        "user_id", date_of("session_start").alias("session_date")
    ).agg(
        F.expr("count(*) AS count"),
        *(
            F.expr(f"count_if({predicate}) AS {rule}")
            for rule, predicate in SESSION_RULES.items()
        ),
    )
    violation_exprs = {rule: rule for rule in SESSION_RULES} | _build_violation_exprs(
        SESSION_ACCOUNT_RULES, "count"
    )
    result_dfs = [
        _aggregate_violations(
            user_days_df.join(account_lookup_df, "user_id", "left"),
            "play_sessions",
            violation_exprs,
            "count",
        ),
        _aggregate_violations(
            sessions_df.groupBy("session_id").count(),
            "play_sessions",
            {"repeated_id": "count - 1"},
            "count",
        ),
        _count_table_violations(accounts_df, "user_accounts", ACCOUNT_RULES),
        _count_table_violations(
            audit_df.join(account_lookup_df, "user_id", "left"),
            "audit_profiles",
            AUDIT_RULES,
        ),
    ]
    return reduce(DataFrame.unionByName, result_dfs).selectExpr(
        "*", "failed_rows = 0 AS passed"
    )


def find_inconsistent_sessions(sessions_df: DataFrame) -> DataFrame:
    """Return sessions whose night flag, winnings, average bet or net loss is inconsistent with their other columns."""
    amounts_in_cents = {
        "wagered": to_cents("amount_wagered"),
        "won": to_cents("amount_won"),
        "lost": to_cents("net_loss"),
        "bet": to_cents("avg_bet_amount"),
    }
    expected_df = sessions_df.withColumns(
        {**amounts_in_cents, "expected_night": night_flag("session_start")}
    ).selectExpr(
        "*",
        "if(wagered < lost, 0, wagered - lost) AS due",
        "if(num_bets > 0, wagered / num_bets, NULL) AS per_bet",
        # Net loss is capped at the wager and net gain at 90% of it. Using tenths of a cent keeps the bound exact.
        "if(wagered >= 0 AND lost IS NOT NULL, least(greatest(10 * lost, -9 * wagered), 10 * wagered), NULL) AS bound",
    )
    mismatch_conditions = {
        "night_wrong": "night_session != expected_night",
        "won_wrong": "won != due",
        "avg_bet_wrong": "per_bet NOT BETWEEN bet - 1 AND bet + 1",
        "loss_wrong": "10 * lost != bound",
    }
    return (
        expected_df.filter(" OR ".join(mismatch_conditions.values()))
        .selectExpr(
            "session_id",
            "user_id",
            "expected_night",
            "due / 100D AS expected_won",
            "if(num_bets > 0, amount_wagered / num_bets, NULL) AS expected_avg_bet",
            "bound / 1000D AS bounded_net_loss",
            *(
                f"if({condition}, 1, 0) AS {name}"
                for name, condition in mismatch_conditions.items()
            ),
        )
        .distinct()
    )


def summarise_behaviour_by_profile(
    accounts_df: DataFrame, sessions_df: DataFrame, audit_df: DataFrame
) -> DataFrame:
    """Compute session counts and mean behaviour metrics for each audited profile that has sessions."""
    user_totals_df = sessions_df.groupBy("user_id").agg(
        F.expr("count(*) AS sessions"),
        *(
            F.expr(f"sum({column}) AS {name}_sum")
            for name, column in _PROFILE_MEAN_COLUMNS.items()
        ),
        *(
            F.expr(f"count({column}) AS {name}_count")
            for name, column in _PROFILE_MEAN_COLUMNS.items()
        ),
    )
    return (
        audit_df.filter("synthetic_profile IS NOT NULL")
        .join(user_totals_df, "user_id", "left")
        .join(
            accounts_df.selectExpr("user_id", "true AS has_account"), "user_id", "left"
        )
        .groupBy("synthetic_profile")
        .agg(
            F.expr("count(has_account) AS total_users"),
            F.expr("count(sessions) AS users_with_sessions"),
            F.expr("sum(sessions) AS sessions"),
            F.expr(
                "try_divide(sum(sessions), count(has_account)) AS sessions_per_total_user"
            ),
            *(
                F.expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}")
                for name in _PROFILE_MEAN_COLUMNS
            ),
        )
        .filter("users_with_sessions > 0")
    )


def _count_table_violations(
    df: DataFrame, table_name: str, rules: Mapping[str, str]
) -> DataFrame:
    return _aggregate_violations(
        df, table_name, _build_violation_exprs(rules, "1"), "1"
    )


def _build_violation_exprs(rules: Mapping[str, str], weight_sql: str) -> dict[str, str]:
    return {
        rule: f"if({predicate}, {weight_sql}, 0)" for rule, predicate in rules.items()
    }


def _aggregate_violations(
    df: DataFrame, table_name: str, violation_exprs: Mapping[str, str], weight_sql: str
) -> DataFrame:
    """Sum the violations of all rules in a single pass. Each input row represents `weight_sql` source rows."""
    map_entries_sql = ", ".join(
        f"'{rule}', coalesce(sum({sql}), 0)" for rule, sql in violation_exprs.items()
    )
    return (
        df.agg(
            F.expr(f"coalesce(sum({weight_sql}), 0) AS checked_rows"),
            F.expr(f"map({map_entries_sql}) AS failures"),
        )
        .selectExpr(
            f"'{table_name}' AS table_name",
            "checked_rows",
            "explode(failures) AS (rule, failed_rows)",
        )
        .select("table_name", "rule", "checked_rows", "failed_rows")
    )
