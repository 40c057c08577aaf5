SELECT
    user_id,
    run_date,
    level AS predicted_risk_label,
    risk_score_high,
    alerting::INT AS alert_required,
    recommended_action,
    human_review_required,
    count(*) FILTER (alerting) OVER own AS alert_runs,
    min(run_date) FILTER (alerting) OVER own AS first_alert_on
FROM {live_rows}
WINDOW own AS (PARTITION BY user_id)
QUALIFY run_date = max(run_date) OVER own
