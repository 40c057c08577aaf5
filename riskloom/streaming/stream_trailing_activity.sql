WITH windows AS (
    SELECT
        user_id,
        session_start::DATE - back::INT AS window_start,
        window_start + 6 AS window_end,
        count(*) AS sessions,
        coalesce(sum(net_loss::DECIMAL(18, 2)), 0)::DOUBLE AS net_loss,
        coalesce(sum(deposit_amount::DECIMAL(18, 2)), 0)::DOUBLE AS deposit_amount
    FROM {placed_sessions}, range(7) AS days(back)
    GROUP BY user_id, window_start
)
FROM windows WHERE sessions >= 3 AND (net_loss >= 50 OR deposit_amount >= 50)
