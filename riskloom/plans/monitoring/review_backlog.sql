WITH reviews AS (
    SELECT DISTINCT review_id, opened_at::DATE AS opened_on, closed_at::DATE AS closed_on
    FROM alert_reviews
    WHERE (closed_at < opened_at) IS NOT TRUE
),
calendar AS (
    SELECT unnest(generate_series(min(opened_on), max(coalesce(closed_on, opened_on)), INTERVAL 1 DAY))::DATE
        AS review_date
    FROM reviews
)
SELECT
    review_date,
    count(*) FILTER (opened_on = review_date) AS opened,
    count(*) FILTER (closed_on = review_date) AS closed,
    count(*) FILTER (is_open) AS backlog,
    (review_date - min(opened_on) FILTER (is_open))::INT AS oldest_open_days
FROM (
    SELECT *, opened_on <= review_date AND (closed_on IS NULL OR closed_on > review_date) AS is_open
    FROM calendar, reviews
)
GROUP BY review_date
