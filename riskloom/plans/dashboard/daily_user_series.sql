SELECT
    user_id,
    session_start::DATE AS session_date,
    coalesce(sum(amount_wagered::DECIMAL(18, 2)), 0)::DOUBLE AS amount_wagered,
    coalesce(sum(deposit_amount::DECIMAL(18, 2)), 0)::DOUBLE AS deposit_amount,
    coalesce(sum(net_loss::DECIMAL(18, 2)), 0)::DOUBLE AS net_loss,
    count(*) AS sessions,
    coalesce(sum(night_session), 0)::BIGINT AS night_sessions,
    coalesce(sum(sum(net_loss::DECIMAL(18, 2))) OVER (PARTITION BY user_id ORDER BY session_date), 0)::DOUBLE
        AS cumulative_net_loss
FROM play_sessions
WHERE user_id IS NOT NULL AND session_start IS NOT NULL
GROUP BY user_id, session_date
