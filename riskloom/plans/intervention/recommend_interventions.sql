SELECT
    user_id,
    risk_label AS true_risk_label,
    predictions.* EXCLUDE (user_id),
    channel_preference,
    sessions_7d,
    sessions_30d,
    deposit_amount_7d,
    deposit_count_7d,
    net_loss_7d,
    net_loss_30d,
    night_sessions_ratio_30d,
    loss_chasing_events_30d,
    cancelled_limit_recently,
    coalesce(main_driver, 'no notable driver') AS main_driver,
    coalesce(main_drivers, 'no notable driver') AS main_drivers,
    intervention_policies.* EXCLUDE (policy_key),
    CASE risk_level WHEN 'low' THEN 'Bajo' WHEN 'medium' THEN 'Medio' ELSE 'Alto' END AS risk_level_es,
    operational_priority_score,
    alert_required,
    alert_reason
FROM {prediction_scores} AS predictions
JOIN {policy_assignment} USING (user_id)
JOIN intervention_policies USING (policy_key)
LEFT JOIN {build_user_features} USING (user_id)
LEFT JOIN {driver_strings} USING (user_id)
