WITH alerts AS (
    SELECT *, lead(run_date) OVER (PARTITION BY user_id ORDER BY run_date) AS superseded_on
    FROM {live_rows}
    QUALIFY policy_key != 'low'
),
standing AS (
    SELECT DISTINCT user_id, run_date, event_id, event_type, event_time
    FROM alerts JOIN account_events USING (user_id)
    WHERE event_time >= run_date AND (superseded_on IS NULL OR event_time < superseded_on)
),
actions AS (
    SELECT
        user_id,
        run_date,
        min(event_time) FILTER (event_type = 'care_message') AS first_message_at,
        min(event_time) FILTER (event_type IN ('limit_set', 'cooling_off', 'self_exclusion')) AS first_tool_use_at,
        count(*) FILTER (event_type = 'promo_sent') AS sent
    FROM standing
    GROUP BY ALL
),
reviews AS (SELECT user_id, run_date, min(opened_at) AS first_review_at FROM alert_reviews GROUP BY ALL)
SELECT
    user_id,
    run_date,
    superseded_on,
    policy_key,
    recommended_action,
    first_review_at,
    first_message_at,
    first_tool_use_at,
    coalesce(sent, 0) AS promotions,
    (human_review_required = 1 AND first_review_at IS NULL)::INT AS review_missing,
    (policy_key IN ('medium', 'high') AND first_message_at IS NULL)::INT AS message_missing,
    (commercial_suppression = 1 AND promotions > 0)::INT AS suppression_broken
FROM alerts LEFT JOIN actions USING (user_id, run_date) LEFT JOIN reviews USING (user_id, run_date)
