WITH per_alert AS (
    SELECT
        run_date,
        policy_key,
        count(review_id) > 0 AS was_reviewed,
        first(trim(lower(outcome), ' ') ORDER BY closed_at DESC, review_id DESC)
            FILTER (closed_at IS NOT NULL AND trim(lower(outcome), ' ') IN ('confirmed', 'escalated', 'dismissed'))
            AS verdict
    FROM {live_rows} LEFT JOIN alert_reviews USING (user_id, run_date)
    WHERE alerting
    GROUP BY user_id, run_date, policy_key
)
SELECT
    run_date,
    policy_key,
    count(*) AS alerts,
    count(*) FILTER (was_reviewed) AS reviewed,
    reviewed / alerts AS coverage,
    count(*) FILTER (verdict = 'confirmed') AS confirmed,
    count(*) FILTER (verdict = 'escalated') AS escalated,
    count(*) FILTER (verdict = 'dismissed') AS dismissed,
    (confirmed + escalated) / nullif(count(verdict), 0) AS review_precision
FROM per_alert
GROUP BY run_date, policy_key
