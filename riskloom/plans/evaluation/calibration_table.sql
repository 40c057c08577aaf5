WITH cases AS (
    SELECT
        model,
        risk_score_high AS score,
        (synthetic_profile = 'high')::INT AS outcome,
        row_number() OVER (PARTITION BY model ORDER BY risk_score_high, user_id) AS r,
        count(*) OVER (PARTITION BY model) AS n
    FROM {levelled_scores} JOIN audit_profiles USING (user_id)
    WHERE is_newest AND synthetic_profile IN ('low', 'medium', 'high')
)
SELECT
    model,
    floor(10 * (r - 1) / n)::INT + 1 AS decile,
    count(*) AS users,
    min(score) AS min_score,
    max(score) AS max_score,
    avg(score) AS mean_score,
    avg(outcome) AS observed_rate,
    avg((score - outcome) ** 2) AS brier_score
FROM cases
GROUP BY model, decile
