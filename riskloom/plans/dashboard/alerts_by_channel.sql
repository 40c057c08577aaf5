SELECT
    channel_preference,
    level AS predicted_risk_label,
    ['Bajo', 'Medio', 'Alto'][severity + 1] AS risk_level_es,
    count(*) AS alerts,
    dense_rank() OVER (ORDER BY channel_preference)::INT AS channel_order
FROM {current_rows} JOIN user_accounts USING (user_id)
WHERE alerting AND channel_preference IS NOT NULL
GROUP BY channel_preference, level, severity
