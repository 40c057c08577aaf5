WITH reviews AS (
    SELECT DISTINCT *, date_diff('second', opened_at, closed_at) / 3600 AS taken
    FROM alert_reviews
    WHERE analyst_id IS NOT NULL
)
SELECT
    analyst_id,
    date_trunc('week', opened_at)::DATE AS week_start,
    count(*) AS reviews,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (taken >= 0) AS finished,
    avg(taken) FILTER (taken >= 0) AS mean_hours,
    median(taken) FILTER (taken >= 0) AS median_hours,
    avg(if(trim(lower(outcome), ' ') = 'escalated', 1, 0)) FILTER (taken >= 0) AS escalation_rate
FROM reviews
GROUP BY analyst_id, week_start
