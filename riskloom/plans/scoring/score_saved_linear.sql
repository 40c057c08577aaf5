WITH margins AS (
    SELECT
        user_id,
        coalesce(sum((x - centre) / spread * coef_low), 0) AS margin_low,
        coalesce(sum((x - centre) / spread * coef_medium), 0) AS margin_medium,
        coalesce(sum((x - centre) / spread * coef_high), 0) AS margin_high
    FROM user_accounts LEFT JOIN {term_values} USING (user_id)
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
