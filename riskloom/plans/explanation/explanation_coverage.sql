WITH explained AS (
    SELECT
        user_id,
        first(driver_label ORDER BY driver_rank) AS label,
        first(contribution ORDER BY driver_rank) AS push,
        count(*) = 5 AND min(contribution) > 0 AS is_full
    FROM {top_drivers}
    GROUP BY user_id
)
SELECT
    level AS predicted_risk_label,
    coalesce(label, 'no notable driver') AS main_driver,
    count(*) AS alerts,
    count(*) / sum(count(*)) OVER (PARTITION BY level) AS level_share,
    count(*) FILTER (is_full) AS fully_explained,
    avg(push) AS mean_contribution
FROM {current_rows} LEFT JOIN explained USING (user_id)
WHERE alerting
GROUP BY level, main_driver
