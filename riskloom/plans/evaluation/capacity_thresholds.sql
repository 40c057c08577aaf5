WITH users AS (
    SELECT
        risk_score_high,
        synthetic_profile = 'high' AS is_high,
        count(*) OVER (ORDER BY risk_score_high DESC) AS at_or_above
    FROM {current_rows} LEFT JOIN audit_profiles USING (user_id)
),
teams AS (
    SELECT capacity_percent, (SELECT count(*) FROM users) * capacity_percent // 100 AS capacity
    FROM unnest([1, 2, 5, 10, 20]) AS percents(capacity_percent)
)
SELECT
    capacity_percent,
    capacity,
    min(risk_score_high) AS threshold,
    count(risk_score_high) AS flagged,
    count(*) FILTER (is_high) AS caught,
    caught / (SELECT greatest(count(*), 1) FROM users WHERE is_high) AS recall_high
FROM teams LEFT JOIN users ON at_or_above <= capacity
GROUP BY capacity_percent, capacity
