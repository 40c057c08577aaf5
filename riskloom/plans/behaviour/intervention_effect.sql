WITH messages AS (
    SELECT DISTINCT event_id, user_id, event_time AS t
    FROM account_events
    WHERE event_type = 'care_message' AND user_id IS NOT NULL AND event_time IS NOT NULL
),
play AS (
    SELECT
        *,
        session_start > t - INTERVAL 14 DAYS AND session_start <= t AS is_before,
        session_start > t AND session_start <= t + INTERVAL 14 DAYS AS is_after
    FROM messages LEFT JOIN play_sessions USING (user_id)
),
next_events AS (
    SELECT messages.event_id AS message_id, event_type
    FROM messages JOIN account_events USING (user_id)
    WHERE event_time > t AND event_time <= t + INTERVAL 14 DAYS
)
SELECT
    event_id,
    user_id,
    t AS event_time,
    count(*) FILTER (is_before) AS sessions_before,
    count(*) FILTER (is_after) AS sessions_after,
    coalesce(sum(net_loss::DECIMAL(18, 2)) FILTER (is_before), 0)::DOUBLE AS net_loss_before,
    coalesce(sum(net_loss::DECIMAL(18, 2)) FILTER (is_after), 0)::DOUBLE AS net_loss_after,
    coalesce(sum(after_loss_return) FILTER (is_before), 0)::BIGINT AS loss_returns_before,
    coalesce(sum(after_loss_return) FILTER (is_after), 0)::BIGINT AS loss_returns_after,
    (event_id IN (SELECT message_id FROM next_events WHERE event_type = 'limit_set'))::INT AS set_limit,
    (event_id IN (SELECT message_id FROM next_events WHERE event_type IN ('cooling_off', 'self_exclusion')))::INT
        AS took_break,
    if(t + INTERVAL 14 DAYS <= (SELECT c FROM {newest_start}), 1, 0) AS complete
FROM play
GROUP BY event_id, user_id, t
