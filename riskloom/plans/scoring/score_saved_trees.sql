WITH steps AS (SELECT leaf_id, unnest(splits, recursive := true) FROM model_leaves),
reached AS (
    SELECT user_id, leaf_id
    FROM steps JOIN {numeric_inputs} USING (feature)
    GROUP BY ALL
    HAVING bool_and((value < threshold) = goes_left)
    UNION ALL
    SELECT user_id, leaf_id FROM user_accounts, model_leaves WHERE len(splits) = 0
),
margins AS (
    SELECT
        user_id,
        coalesce(sum(leaf_value) FILTER (class_label = 'low'), 0) AS margin_low,
        coalesce(sum(leaf_value) FILTER (class_label = 'medium'), 0) AS margin_medium,
        coalesce(sum(leaf_value) FILTER (class_label = 'high'), 0) AS margin_high
    FROM user_accounts LEFT JOIN reached USING (user_id) LEFT JOIN model_leaves USING (leaf_id)
    GROUP BY user_id
)
SELECT
    *,
    1 / (1 + exp(margin_medium - margin_low) + exp(margin_high - margin_low)) AS risk_score_low,
    1 / (1 + exp(margin_low - margin_medium) + exp(margin_high - margin_medium)) AS risk_score_medium,
    1 / (1 + exp(margin_low - margin_high) + exp(margin_medium - margin_high)) AS risk_score_high,
    CASE
        WHEN margin_low >= greatest(margin_medium, margin_high) THEN 'low'
        WHEN margin_medium >= margin_high THEN 'medium'
        ELSE 'high'
    END AS predicted_risk_label,
    greatest(risk_score_low, risk_score_medium, risk_score_high) AS risk_score
FROM margins
