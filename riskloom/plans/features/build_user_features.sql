WITH
    w7 AS (SELECT user_id, COLUMNS(* EXCLUDE (user_id, window_name)) AS "\0_7d"
        FROM {window_measures} WHERE window_name = '7d'),
    w14 AS (SELECT user_id, COLUMNS(* EXCLUDE (user_id, window_name)) AS "\0_14d"
        FROM {window_measures} WHERE window_name = '14d'),
    w30 AS (SELECT user_id, COLUMNS(* EXCLUDE (user_id, window_name)) AS "\0_30d"
        FROM {window_measures} WHERE window_name = '30d'),
    base AS (SELECT user_id, COLUMNS(* EXCLUDE (user_id, window_name)) AS "\0_hist_90d_before_7d"
        FROM {window_measures} WHERE window_name = 'hist_90d_before_7d'),
    past AS (SELECT user_id, COLUMNS(* EXCLUDE (user_id, window_name)) AS "\0_hist_before_7d"
        FROM {window_measures} WHERE window_name = 'hist_before_7d'),
    accounts AS (
        SELECT * REPLACE (
            coalesce(limit_configured, 0) AS limit_configured,
            coalesce(marketing_opt_in, 0) AS marketing_opt_in,
            coalesce(self_excluded, 0) AS self_excluded
        )
        FROM user_accounts
    )
SELECT *
FROM accounts
JOIN w7 USING (user_id)
JOIN w14 USING (user_id)
JOIN w30 USING (user_id)
JOIN base USING (user_id)
JOIN past USING (user_id)
JOIN (SELECT user_id, days_since_last_session FROM {user_recency}) USING (user_id)
JOIN {change_ratios} USING (user_id)
JOIN (SELECT * EXCLUDE (limit_configured) FROM {protection_flags}) USING (user_id)
JOIN (SELECT user_id, risk_score_rule, risk_label, COLUMNS('^flag_') FROM {rule_risk_labels}) USING (user_id)
