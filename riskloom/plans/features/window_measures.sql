WITH windows AS (
    SELECT window_name, c - to_days(far) AS opens, c - to_days(near) AS closes
    FROM {newest_start}, (
        VALUES ('7d', 0, 7), ('14d', 0, 14), ('30d', 0, 30), ('hist_90d_before_7d', 7, 97), ('hist_before_7d', 7, NULL)
    ) AS spans(window_name, near, far)
),
inside AS (
    SELECT * FROM play_sessions, windows WHERE session_start <= closes AND (opens IS NULL OR session_start > opens)
)
SELECT
    user_id,
    window_name,
    count(session_id) AS sessions,
    count(DISTINCT session_start::DATE) AS active_days,
    coalesce(sum(amount_wagered::DECIMAL(18, 2)), 0)::DOUBLE AS total_wagered,
    coalesce(sum(net_loss::DECIMAL(18, 2)), 0)::DOUBLE AS net_loss,
    coalesce(sum(avg_bet_amount::DECIMAL(18, 2))::DOUBLE / count(avg_bet_amount), 0) AS avg_bet_amount,
    coalesce(sum(amount_wagered::DECIMAL(18, 2))::DOUBLE / count(amount_wagered), 0) AS avg_wagered_per_session,
    coalesce(sum(session_duration_min) / count(session_duration_min), 0) AS avg_session_duration,
    coalesce(max(session_duration_min), 0) AS max_session_duration,
    coalesce(sum(night_session) / count(night_session), 0) AS night_sessions_ratio,
    coalesce(sum(deposit_amount::DECIMAL(18, 2)), 0)::DOUBLE AS deposit_amount,
    coalesce(sum(deposit_count), 0)::BIGINT AS deposit_count,
    coalesce(sum(after_loss_return), 0)::BIGINT AS loss_chasing_events,
    greatest(count(DISTINCT product_type) - 1, 0) AS product_switch_count,
    greatest(count(DISTINCT channel) - 1, 0) AS channel_switch_count
FROM (SELECT user_id, window_name FROM user_accounts, windows)
LEFT JOIN inside USING (user_id, window_name)
GROUP BY user_id, window_name
