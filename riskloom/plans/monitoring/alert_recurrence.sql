WITH ended AS (
    SELECT *, CASE
        WHEN EXISTS (
            FROM alert_reviews r
            WHERE r.user_id = episode.user_id AND opened_at::DATE >= opened_on AND opened_at::DATE < closed_on
        ) THEN 'review'
        WHEN EXISTS (
            FROM account_events e
            WHERE e.user_id = episode.user_id AND event_type = 'care_message'
                AND event_time::DATE >= opened_on AND event_time::DATE < closed_on
        ) THEN 'message'
        ELSE 'none'
    END AS intervention
    FROM {alert_register_merge} episode
), later AS (
    SELECT
        peak_level,
        intervention,
        alerting,
        (row_number() OVER by_run)::INTEGER AS runs_after,
        sum(alerting::INTEGER) OVER by_run - alerting::INTEGER AS alerts_before
    FROM ended JOIN {live_rows} USING (user_id)
    WHERE run_date > closed_on
    WINDOW by_run AS (PARTITION BY user_id, closed_on ORDER BY run_date)
), steps AS (
    SELECT peak_level, intervention, runs_after, count(*) AS followed, count(*) FILTER (alerting) AS recurred
    FROM later
    WHERE alerts_before = 0
    GROUP BY ALL
)
SELECT *, 1 - product(1 - recurred / followed) OVER curve AS cumulative_recurrence
FROM steps
WINDOW curve AS (PARTITION BY peak_level, intervention ORDER BY runs_after)
