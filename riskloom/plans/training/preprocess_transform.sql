WITH transformed AS (
    SELECT user_id, feature, if(std = 0, 0, (value - mean) / std) AS value
    FROM {numeric_inputs} JOIN {preprocess_stats} USING (feature)
    UNION ALL
    SELECT user_id, feature || '_' || category, (coalesce(value, most_frequent) = category)::DOUBLE
    FROM {text_inputs}
    JOIN {preprocess_stats} USING (feature)
    JOIN (SELECT DISTINCT feature, value AS category FROM {text_inputs} WHERE value IS NOT NULL) USING (feature)
)
SELECT user_id, feature, value, label_id FROM transformed JOIN {model_input} USING (user_id)
