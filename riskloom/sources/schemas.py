"""Schemas of the input tables."""

from collections.abc import Mapping

# Session fields reported by a site, in the column order of its CSV files.
SESSION_FIELDS = {
    "session_id": "string",
    "user_id": "string",
    "session_start": "timestamp_ntz",
    "channel": "string",
    "product_type": "string",
    "session_duration_min": "int",
    "amount_wagered": "double",
    "amount_won": "double",
    "net_loss": "double",
    "num_bets": "int",
    "avg_bet_amount": "double",
    "deposit_amount": "double",
    "deposit_count": "int",
    "night_session": "int",
    "after_loss_return": "int",
}

SCHEMAS = {
    "user_accounts": {
        "user_id": "string",
        "age_band": "string",
        "province": "string",
        "registration_date": "date",
        "channel_preference": "string",
        "limit_configured": "int",
        "marketing_opt_in": "int",
        "self_excluded": "int",
    },
    "play_sessions": {**SESSION_FIELDS, "received_at": "timestamp_ntz"},
    "audit_profiles": {
        "user_id": "string",
        "synthetic_profile": "string",
        "cancelled_limit_recently": "int",
    },
    "session_feed": {
        "line_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "line": "string",
    },
    "score_log": {
        "user_id": "string",
        "run_date": "date",
        "model": "string",
        "risk_score_low": "double",
        "risk_score_medium": "double",
        "risk_score_high": "double",
        "anomaly_score": "double",
    },
    "attribution_log": {
        "user_id": "string",
        "feature": "string",
        "contribution": "double",
    },
    "alert_reviews": {
        "review_id": "bigint",
        "user_id": "string",
        "run_date": "date",
        "analyst_id": "bigint",
        "opened_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
        "outcome": "string",
        "note": "string",
    },
    "account_events": {
        "event_id": "bigint",
        "user_id": "string",
        "event_time": "timestamp_ntz",
        "event_type": "string",
        "duration_days": "int",
        "campaign": "string",
    },
    "model_leaves": {
        "leaf_id": "bigint",
        "tree_id": "bigint",
        "class_label": "string",
        "leaf_value": "double",
        "splits": "array<struct<feature:string,threshold:double,goes_left:boolean,share:double>>",
    },
    "model_terms": {
        "term": "string",
        "source_column": "string",
        "category": "string",
        "centre": "double",
        "spread": "double",
        "coef_low": "double",
        "coef_medium": "double",
        "coef_high": "double",
    },
    "intervention_policies": {
        "policy_key": "string",
        "review_priority": "string",
        "recommended_action": "string",
        "recommended_action_label": "string",
        "action_detail": "string",
        "human_review_required": "int",
        "commercial_suppression": "int",
        "audit_required": "int",
    },
    "driver_phrases": {
        "feature_key": "string",
        "list_order": "int",
        "driver_label": "string",
    },
}

# Columns that may be missing from an input, in which case they are read as null.
OPTIONAL_COLUMNS = {
    ("play_sessions", "received_at"),
    ("audit_profiles", "cancelled_limit_recently"),
}

# Additional columns that a table may have: the session start date, and whether a logged model was the live one.
EXTRA_COLUMNS = {
    "play_sessions": {"session_date": "date"},
    "score_log": {"is_live": "boolean"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
