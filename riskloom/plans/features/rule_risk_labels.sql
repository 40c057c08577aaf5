SELECT
    user_id,
    (loss_increase_ratio >= 1.75 AND week.net_loss >= 50)::INT AS flag_high_loss_growth,
    (frequency_increase_ratio >= 1.75 AND week.sessions >= 3)::INT AS flag_high_frequency_growth,
    (deposit_increase_ratio >= 1.75 AND week.deposit_amount >= 50)::INT AS flag_high_deposit_growth,
    (month.loss_chasing_events >= 2)::INT AS flag_loss_chasing_events,
    (month.night_sessions_ratio >= 0.30 AND month.sessions >= 3)::INT AS flag_high_night_activity,
    (month.avg_session_duration >= 60 OR month.max_session_duration >= 120)::INT AS flag_long_sessions,
    cancelled_limit_recently,
    (
        2 * flag_high_loss_growth + 1.5 * flag_high_frequency_growth + 1.5 * flag_high_deposit_growth
        + 2 * flag_loss_chasing_events + flag_high_night_activity + 1.5 * flag_long_sessions
        + 2.5 * cancelled_limit_recently
    )::DOUBLE AS risk_score_rule,
    CASE WHEN risk_score_rule >= 6 THEN 'high' WHEN risk_score_rule >= 1.5 THEN 'medium' ELSE 'low' END AS risk_label
FROM {change_ratios}
JOIN {protection_flags} USING (user_id)
JOIN (FROM {window_measures} WHERE window_name = '7d') AS week USING (user_id)
JOIN (FROM {window_measures} WHERE window_name = '30d') AS month USING (user_id)
