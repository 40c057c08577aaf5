WITH used AS (
    FROM account_events, {newest_start}
    WHERE event_time <= c AND event_type IN ('limit_set', 'limit_cancelled', 'cooling_off', 'self_exclusion')
)
SELECT
    user_id,
    if(first(event_type ORDER BY event_time DESC, event_id DESC) FILTER (event_type ^@ 'limit') = 'limit_set', 1, 0)
        AS limit_active,
    if(bool_or(event_type = 'limit_cancelled' AND event_time > c - INTERVAL 30 DAYS), 1, 0) AS cancelled_30d,
    if(bool_or(event_type = 'cooling_off'), 1, 0) AS cooling_off_ever,
    if(bool_or(
        event_type IN ('cooling_off', 'self_exclusion')
        AND (duration_days IS NULL OR epoch(event_time) + duration_days * 86400.0::DOUBLE > epoch(c))
    ), 1, 0) AS on_break,
    max(event_time) AS last_tool_use,
    (limit_active != coalesce(limit_configured, 0))::INT AS limit_mismatch,
    (cancelled_30d != coalesce(cancelled_limit_recently, 0))::INT AS cancellation_mismatch
FROM user_accounts LEFT JOIN audit_profiles USING (user_id) LEFT JOIN used USING (user_id)
GROUP BY user_id, limit_configured, cancelled_limit_recently
