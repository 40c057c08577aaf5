SELECT
    feature,
    coalesce(
        (SELECT driver_label FROM driver_phrases WHERE feature_key = feature),
        (
            SELECT driver_label FROM driver_phrases WHERE starts_with(feature, feature_key || '_')
            ORDER BY list_order, feature_key LIMIT 1
        ),
        replace(feature, '_', ' ')
    ) AS driver_label
FROM (SELECT feature FROM attribution_log UNION SELECT unnest(splits).feature FROM model_leaves)
