WITH average_precision AS (
    SELECT cases.model, avg(curve.precision) AS area
    FROM {labelled_cases} AS cases
    JOIN {precision_recall_curve} AS curve ON cases.model = curve.model AND risk_score_high = threshold
    WHERE truth = 'high'
    GROUP BY cases.model
),
models AS (
    SELECT
        model,
        sum(support)::BIGINT AS cases,
        max(p) FILTER (class_name = 'high') AS precision_high,
        max(r) FILTER (class_name = 'high') AS recall_high,
        max(f1) FILTER (class_name = 'high') AS f1_high,
        coalesce(max(area), 0) AS pr_auc_high,
        avg(f1) FILTER (support > 0 OR predicted > 0) AS macro_f1,
        weighted_avg(f1, support) AS weighted_f1
    FROM {class_quality} LEFT JOIN average_precision USING (model)
    GROUP BY model
)
SELECT
    *,
    row_number() OVER (ORDER BY recall_high DESC, round(f1_high, 12) DESC, round(pr_auc_high, 12) DESC, model)::INT
        AS model_rank,
    model_rank = 1 AS selected
FROM models
