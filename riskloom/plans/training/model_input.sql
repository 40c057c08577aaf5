SELECT
    * EXCLUDE (
        registration_date, risk_label, risk_score_rule, flag_high_loss_growth, flag_high_frequency_growth,
        flag_high_deposit_growth, flag_loss_chasing_events, flag_high_night_activity, flag_long_sessions
    ),
    list_position(['low', 'medium', 'high'], risk_label) - 1 AS label_id
FROM {build_user_features}
