SELECT
    row_number() OVER (ORDER BY queue_position)::INT AS page_position,
    user_id, risk_level_es, risk_score_high, operational_priority_score, channel_preference, main_driver,
    recommended_action_label, human_review_required, commercial_suppression, alert_reason
FROM {alert_queue}
WHERE predicted_risk_label IN ('high', 'medium')
    AND (channel_preference IS NOT NULL OR (SELECT count(channel_preference) FROM {alert_queue}) = 0)
    AND risk_score_high >= 0
QUALIFY page_position <= 500
