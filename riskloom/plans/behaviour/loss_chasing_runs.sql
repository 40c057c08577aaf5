WITH losing AS (
    SELECT *, session_start - lag(session_start) OVER (PARTITION BY user_id ORDER BY session_start) AS gap
    FROM {placed_sessions}
    WHERE net_loss > 0
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 24 HOURS) OVER (PARTITION BY user_id ORDER BY session_start) AS run
    FROM losing
)
SELECT
    user_id,
    min(session_start) AS run_start,
    max(session_start) AS run_end,
    count(*) AS losing_sessions,
    sum(net_loss::DECIMAL(18, 2))::DOUBLE AS net_loss,
    coalesce(sum(deposit_amount::DECIMAL(18, 2)), 0)::DOUBLE AS deposit_amount
FROM numbered
GROUP BY user_id, run
HAVING count(*) >= 2
