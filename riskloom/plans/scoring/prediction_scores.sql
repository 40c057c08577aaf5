SELECT
    user_id,
    level AS predicted_risk_label,
    risk_score_low,
    risk_score_medium,
    risk_score_high,
    level AS risk_level,
    greatest(risk_score_low, risk_score_medium, risk_score_high) AS risk_score,
    anomaly_score,
    anomalous::INT AS anomaly_flag
FROM {current_rows}
