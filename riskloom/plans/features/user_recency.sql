SELECT
    user_id,
    c AS cutoff,
    max(session_start) AS last_session_start,
    coalesce(date_diff('second', max(session_start), c) / 86400, 999) AS days_since_last_session
FROM (FROM user_accounts, {newest_start}) LEFT JOIN play_sessions USING (user_id)
GROUP BY user_id, c
