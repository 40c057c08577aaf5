WITH medians AS (SELECT feature, median FROM {preprocess_stats} WHERE kind = 'numeric'),
steps AS (SELECT leaf_id, class_label, leaf_value, unnest(splits, recursive := true) FROM model_leaves),
-- Whether a leaf's splits on one feature hold for the user's own value, and for the median.
tested AS (
    SELECT
        user_id,
        leaf_id,
        class_label,
        leaf_value,
        feature,
        bool_and((value < threshold) = goes_left) AS as_given,
        bool_and((median < threshold) = goes_left) AS withheld
    FROM steps JOIN medians USING (feature) JOIN {numeric_inputs} USING (feature)
    GROUP BY ALL
),
-- A feature decides about a leaf if all splits on other features hold.
deciding AS (
    SELECT *, leaf_value * (withheld::INT - as_given::INT) AS shift
    FROM tested
    QUALIFY count(*) FILTER (NOT as_given) OVER (PARTITION BY user_id, leaf_id) = (NOT as_given)::INT
),
margins AS (
    SELECT
        user_id,
        feature,
        predicted_risk_label,
        risk_score_high,
        any_value(margin_low) + coalesce(sum(shift) FILTER (class_label = 'low'), 0) AS low,
        any_value(margin_medium) + coalesce(sum(shift) FILTER (class_label = 'medium'), 0) AS medium,
        any_value(margin_high) + coalesce(sum(shift) FILTER (class_label = 'high'), 0) AS high
    FROM {score_saved_trees} CROSS JOIN medians LEFT JOIN deciding USING (user_id, feature)
    GROUP BY ALL
),
rescored AS (
    SELECT
        *,
        CASE WHEN low >= greatest(medium, high) THEN 'low' WHEN medium >= high THEN 'medium' ELSE 'high' END AS label,
        1 / (1 + exp(low - high) + exp(medium - high)) AS score
    FROM margins JOIN (SELECT user_id, label_id = 2 AS is_high FROM {model_input}) USING (user_id)
),
varying AS (
    FROM {numeric_inputs} QUALIFY min(value) OVER (PARTITION BY feature) < max(value) OVER (PARTITION BY feature)
),
correlations AS (
    SELECT one.feature, abs(corr(one.value, other.value)) AS strength
    FROM varying AS one JOIN varying AS other ON one.user_id = other.user_id AND one.feature != other.feature
    GROUP BY one.feature, other.feature
)
SELECT
    feature,
    (feature IN (SELECT feature FROM steps))::INT AS used_by_model,
    count(*) FILTER (label != predicted_risk_label) AS labels_changed,
    coalesce(avg((predicted_risk_label = 'high')::INT) FILTER (is_high), 0) AS baseline_recall_high,
    coalesce(avg((label = 'high')::INT) FILTER (is_high), 0) AS recall_high,
    avg(abs(score - risk_score_high)) AS mean_abs_score_change,
    (SELECT max(strength) FROM correlations WHERE correlations.feature = rescored.feature) AS max_abs_correlation
FROM rescored
GROUP BY feature
