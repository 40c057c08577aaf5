SELECT model, risk_label AS truth, level, risk_score_high
FROM {levelled_scores} JOIN {rule_risk_labels} USING (user_id)
WHERE is_newest
