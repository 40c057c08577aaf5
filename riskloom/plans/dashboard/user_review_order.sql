SELECT row_number() OVER (ORDER BY severity DESC, ordering_score DESC, user_id) AS review_position, * EXCLUDE (severity)
FROM (
    SELECT
        user_id,
        level AS predicted_risk_label,
        [NULL, risk_score_medium, risk_score_high][severity + 1] AS ordering_score,
        severity
    FROM {current_rows}
)
