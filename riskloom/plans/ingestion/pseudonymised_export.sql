SELECT DISTINCT
    sha256('demo-secret:' || session_id) AS session_key,
    sha256('demo-secret:' || user_id) AS user_key,
    session_start::DATE AS session_date,
    age_band,
    channel,
    session_duration_min,
    amount_wagered,
    net_loss,
    deposit_amount,
    night_session,
    after_loss_return
FROM play_sessions LEFT JOIN user_accounts USING (user_id)
WHERE user_id IS NOT NULL AND session_start > (SELECT c - INTERVAL 97 DAYS FROM {newest_start})
