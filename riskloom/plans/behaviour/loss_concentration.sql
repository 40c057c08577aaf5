WITH days AS (
    SELECT user_id, session_start::DATE AS day, sum(net_loss::DECIMAL(18, 2)) AS lost
    FROM play_sessions, {newest_start}
    WHERE user_id IS NOT NULL AND session_start > c - INTERVAL 30 DAYS
    GROUP BY ALL
)
SELECT
    user_id,
    count(*) AS losing_days,
    sum(lost)::DOUBLE AS total_day_losses,
    first(day ORDER BY lost DESC, day) AS worst_day,
    max(lost)::DOUBLE AS worst_day_loss,
    list_sum(list(lost ORDER BY lost DESC)[:3])::DOUBLE / sum(lost)::DOUBLE AS top3_share
FROM days
WHERE lost > 0
GROUP BY user_id
