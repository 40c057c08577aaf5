SELECT
    session_start::DATE AS session_date,
    coalesce(channel, 'unknown') AS channel,
    coalesce(product_type, 'unknown') AS product_type,
    count(*) AS sessions,
    coalesce(sum(amount_wagered::DECIMAL(18, 2)), 0)::DOUBLE AS amount_wagered,
    coalesce(sum(net_loss::DECIMAL(18, 2)), 0)::DOUBLE AS net_loss,
    coalesce(sum(deposit_amount::DECIMAL(18, 2)), 0)::DOUBLE AS deposit_amount,
    coalesce(sum(night_session), 0)::BIGINT AS night_sessions
FROM (SELECT DISTINCT * FROM play_sessions WHERE session_start IS NOT NULL)
GROUP BY 1, 2, 3
