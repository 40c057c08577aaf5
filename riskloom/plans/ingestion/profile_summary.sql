SELECT
    synthetic_profile,
    (
        SELECT count(*) FROM user_accounts JOIN audit_profiles AS other USING (user_id)
        WHERE other.synthetic_profile = audit_profiles.synthetic_profile
    ) AS total_users,
    count(DISTINCT user_id) AS users_with_sessions,
    count(*) AS sessions,
    count(*) / nullif((
        SELECT count(*) FROM user_accounts JOIN audit_profiles AS other USING (user_id)
        WHERE other.synthetic_profile = audit_profiles.synthetic_profile
    ), 0) AS sessions_per_total_user,
    avg(amount_wagered) AS avg_wagered,
    avg(net_loss) AS avg_net_loss,
    avg(session_duration_min) AS avg_duration,
    avg(night_session) AS night_ratio,
    avg(after_loss_return) AS after_loss_return_ratio,
    avg(deposit_amount) AS avg_deposit_amount
FROM play_sessions JOIN audit_profiles USING (user_id)
WHERE synthetic_profile IS NOT NULL
GROUP BY synthetic_profile
