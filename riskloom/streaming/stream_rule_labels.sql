SELECT user_id, c AS cutoff, sessions_7d, sessions_30d, net_loss_7d, deposit_amount_7d, risk_score_rule, risk_label
FROM {build_user_features}, {newest_start}
