SELECT
    user_id,
    date_trunc('week', session_start)::DATE AS week_start,
    count(*) AS sessions,
    coalesce(sum(amount_wagered::DECIMAL(18, 2)), 0)::DOUBLE AS amount_wagered,
    coalesce(sum(net_loss::DECIMAL(18, 2)), 0)::DOUBLE AS net_loss
FROM play_sessions
WHERE user_id IS NOT NULL AND session_start IS NOT NULL
GROUP BY user_id, week_start
