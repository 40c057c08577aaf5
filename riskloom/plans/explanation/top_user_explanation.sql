SELECT user_id, risk_score_high, driver_rank, feature, driver_label, contribution
FROM {top_drivers}
WHERE user_id = (SELECT user_id FROM {current_rows} WHERE level = 'high' ORDER BY risk_score_high DESC, user_id LIMIT 1)
