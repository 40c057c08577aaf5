SELECT
    user_id,
    coalesce(limit_configured, 0) AS limit_configured,
    coalesce(self_excluded, 0) AS self_exclusion_attempt,
    if(self_excluded = 1 OR (limit_configured = 1 AND last_session_start <= cutoff - INTERVAL 30 DAYS), 1, 0)
        AS cooling_off_used,
    coalesce(cancelled_limit_recently, 0) AS cancelled_limit_recently
FROM user_accounts JOIN {user_recency} USING (user_id) LEFT JOIN audit_profiles USING (user_id)
