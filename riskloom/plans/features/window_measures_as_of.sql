WITH inside AS (
    SELECT *, received_at > TIMESTAMP '2026-03-02' AS late
    FROM play_sessions
    WHERE session_start > TIMESTAMP '2026-03-02' - INTERVAL 30 DAYS AND session_start <= TIMESTAMP '2026-03-02'
),
known AS (
    SELECT
        user_id,
        count(session_id) AS sessions,
        count(DISTINCT session_start::DATE) AS active_days,
        coalesce(sum(amount_wagered::DECIMAL(18, 2)), 0)::DOUBLE AS total_wagered,
        coalesce(sum(net_loss::DECIMAL(18, 2)), 0)::DOUBLE AS net_loss,
        coalesce(avg(avg_bet_amount), 0) AS avg_bet_amount,
        coalesce(avg(amount_wagered), 0) AS avg_wagered_per_session,
        coalesce(avg(session_duration_min), 0) AS avg_session_duration,
        coalesce(max(session_duration_min), 0) AS max_session_duration,
        coalesce(avg(night_session), 0) AS night_sessions_ratio,
        coalesce(sum(deposit_amount::DECIMAL(18, 2)), 0)::DOUBLE AS deposit_amount,
        coalesce(sum(deposit_count), 0)::BIGINT AS deposit_count,
        coalesce(sum(after_loss_return), 0)::BIGINT AS loss_chasing_events,
        greatest(count(DISTINCT product_type) - 1, 0) AS product_switch_count,
        greatest(count(DISTINCT channel) - 1, 0) AS channel_switch_count
    FROM user_accounts LEFT JOIN (FROM inside WHERE NOT late) USING (user_id)
    GROUP BY user_id
),
arrived_later AS (
    SELECT
        user_id,
        count(session_id) AS late_sessions,
        coalesce(sum(net_loss::DECIMAL(18, 2)), 0)::DOUBLE AS late_net_loss
    FROM user_accounts LEFT JOIN (FROM inside WHERE late) USING (user_id)
    GROUP BY user_id
)
SELECT * FROM known JOIN arrived_later USING (user_id)
