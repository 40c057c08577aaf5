WITH candidates AS (
    FROM {tree_attributions} QUALIFY contribution > 0 OR max(contribution) OVER (PARTITION BY user_id) <= 0
)
SELECT
    user_id,
    saved.predicted_risk_label,
    saved.risk_score_high,
    anomaly_score,
    anomaly_flag,
    row_number() OVER (PARTITION BY user_id ORDER BY abs(contribution) DESC, feature)::INT AS driver_rank,
    feature,
    driver_label,
    contribution,
    abs(contribution) AS abs_contribution
FROM candidates
JOIN {feature_labels} USING (feature)
JOIN {score_saved_trees} AS saved USING (user_id)
LEFT JOIN {prediction_scores} USING (user_id)
QUALIFY driver_rank <= 5
