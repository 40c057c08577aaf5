SELECT DISTINCT
    model,
    risk_score_high AS threshold,
    count(*) OVER at_or_above AS flagged,
    count(*) FILTER (truth = 'high') OVER at_or_above AS true_positives,
    true_positives / flagged AS "precision",
    true_positives / greatest(count(*) FILTER (truth = 'high') OVER (PARTITION BY model), 1) AS recall
FROM {labelled_cases}
WINDOW at_or_above AS (PARTITION BY model ORDER BY risk_score_high DESC)
