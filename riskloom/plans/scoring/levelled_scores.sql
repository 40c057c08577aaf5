SELECT
    *,
    CASE
        WHEN risk_score_low >= greatest(risk_score_medium, risk_score_high) THEN 'low'
        WHEN risk_score_medium >= risk_score_high THEN 'medium'
        ELSE 'high'
    END AS level,
    list_position(['low', 'medium', 'high'], level) - 1 AS severity,
    coalesce(anomaly_score > 0, false) AS anomalous,
    level != 'low' OR anomalous AS alerting,
    if(level = 'low' AND anomalous, 'anomaly', level) AS policy_key,
    run_date = max(run_date) OVER (PARTITION BY model) AS is_newest,
    dense_rank() OVER (PARTITION BY model ORDER BY run_date) AS run
FROM score_log
