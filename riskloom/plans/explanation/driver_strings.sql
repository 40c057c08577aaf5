SELECT
    user_id,
    first(driver_label ORDER BY place) AS main_driver,
    string_agg(driver_label, ' | ' ORDER BY place) AS main_drivers
FROM (SELECT user_id, driver_label, min(driver_rank) AS place FROM {top_drivers} GROUP BY ALL)
GROUP BY user_id
