SELECT
    user_id,
    row_number() OVER (ORDER BY session_start NULLS LAST, session_id) AS session_number,
    session_id,
    session_start,
    session_start::DATE AS session_date,
    date_trunc('week', session_start)::DATE AS week_start,
    channel, product_type, session_duration_min, amount_wagered, net_loss, deposit_amount,
    level AS predicted_risk_label,
    risk_score_high, action_detail, human_review_required, channel_preference
FROM {current_rows} JOIN play_sessions USING (user_id) LEFT JOIN user_accounts USING (user_id)
WHERE user_id = (SELECT user_id FROM {user_review_order} WHERE review_position = 1)
