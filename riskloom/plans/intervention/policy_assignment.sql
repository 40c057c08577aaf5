SELECT
    user_id,
    level AS predicted_risk_label,
    anomalous::INT AS anomaly_flag,
    policy_key,
    review_priority,
    recommended_action,
    human_review_required,
    commercial_suppression,
    audit_required,
    least(0.70 * risk_score_high + 0.20 * anomalous::DOUBLE + 0.10 * coalesce(cancelled_limit_recently, 0)::DOUBLE, 1)
        AS operational_priority_score,
    alerting::INT AS alert_required,
    CASE
        WHEN level = 'high' THEN 'high_risk'
        WHEN level = 'medium' THEN 'medium_risk'
        WHEN anomalous THEN 'anomaly'
        ELSE 'none'
    END AS alert_reason
FROM {current_rows} LEFT JOIN (FROM audit_profiles SEMI JOIN user_accounts USING (user_id)) USING (user_id)
