WITH stretches AS (
    SELECT *, count(*) FILTER (NOT alerting) OVER by_run AS stretch, lead(run_date) OVER by_run AS next_date
    FROM {live_rows}
    WINDOW by_run AS (PARTITION BY user_id ORDER BY run_date)
)
SELECT
    user_id,
    min(run_date) AS opened_on,
    max(run_date) AS last_alert_on,
    last(next_date ORDER BY run_date) AS closed_on,
    count(*) AS alert_runs,
    last(level ORDER BY severity) AS peak_level,
    last(level ORDER BY run_date) AS last_level,
    max(risk_score_high) AS peak_score_high
FROM stretches
WHERE alerting
GROUP BY user_id, stretch
