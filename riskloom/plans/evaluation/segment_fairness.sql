WITH favourites AS (
    SELECT user_id, first(product_type ORDER BY plays DESC, product_type) AS product
    FROM (SELECT user_id, product_type, count(*) AS plays FROM play_sessions GROUP BY ALL)
    WHERE product_type IS NOT NULL
    GROUP BY user_id
),
members AS (
    SELECT
        unnest(['channel_preference', 'age_band', 'province', 'product', 'tenure']) AS dimension,
        unnest([
            channel_preference, age_band, province, product,
            CASE
                WHEN run_date - registration_date < 365 THEN 'new'
                WHEN registration_date IS NOT NULL THEN 'established'
            END
        ]) AS value,
        alerting,
        level = 'high' AS called,
        CASE synthetic_profile WHEN 'high' THEN true WHEN 'medium' THEN false WHEN 'low' THEN false END AS is_high
    FROM {current_rows}
    JOIN user_accounts USING (user_id)
    LEFT JOIN favourites USING (user_id)
    LEFT JOIN audit_profiles USING (user_id)
)
SELECT
    dimension,
    coalesce(value, 'unknown') AS segment,
    count(*) AS users,
    count(*) FILTER (alerting) AS alerts,
    alerts / users AS alert_rate,
    coalesce(avg(is_high::INT) FILTER (called), 0) AS precision_high,
    coalesce(avg(called::INT) FILTER (is_high), 0) AS recall_high
FROM members
GROUP BY dimension, segment
