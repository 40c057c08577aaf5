SELECT
    now.run_date,
    count(*) AS users,
    count(*) FILTER (now.alerting) AS alerts,
    alerts / users AS alert_rate,
    count(*) FILTER (now.alerting AND earlier.alerting IS NOT TRUE) AS new_alerts,
    sum(now.human_review_required)::BIGINT AS human_reviews,
    sum(now.commercial_suppression)::BIGINT AS commercial_suppressions,
    commercial_suppressions / users AS suppression_rate
FROM {live_rows} AS now LEFT JOIN {live_rows} AS earlier ON earlier.user_id = now.user_id AND earlier.run = now.run - 1
GROUP BY now.run_date
