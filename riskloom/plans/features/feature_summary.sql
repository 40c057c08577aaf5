SELECT
    risk_label,
    count(*) AS users,
    avg(sessions_7d) AS sessions_7d_mean,
    avg(sessions_30d) AS sessions_30d_mean,
    avg(frequency_increase_ratio) AS frequency_increase_ratio_mean,
    avg(total_wagered_30d) AS total_wagered_30d_mean,
    avg(net_loss_30d) AS net_loss_30d_mean,
    avg(deposit_amount_7d) AS deposit_amount_7d_mean,
    avg(night_sessions_ratio_30d) AS night_sessions_ratio_30d_mean,
    avg(loss_chasing_events_30d) AS loss_chasing_events_30d_mean,
    avg(cancelled_limit_recently) AS cancelled_limit_recently_rate,
    avg(risk_score_rule) AS risk_score_rule_mean,
    count(*) / (SELECT count(*) FROM user_accounts) AS user_share
FROM {build_user_features}
GROUP BY risk_label
