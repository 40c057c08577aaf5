WITH checks AS (
    SELECT 'play_sessions' AS table_name, unnest(map_entries(MAP {
        'repeated_id': row_number() OVER (PARTITION BY session_id) > 1,
        'missing_user': s.user_id IS NULL,
        'unknown_user': s.user_id IS NOT NULL AND a.user_id IS NULL,
        'missing_start': session_start IS NULL,
        'before_registration': session_start::DATE < registration_date,
        'bad_channel': channel NOT IN ('online', 'retail'),
        'short_duration': session_duration_min < 5,
        'no_bets': num_bets < 1,
        'negative_amount': amount_wagered < 0 OR amount_won < 0 OR avg_bet_amount < 0 OR deposit_amount < 0,
        'missing_amount': amount_wagered + net_loss + deposit_amount IS NULL
    })) AS result
    FROM play_sessions AS s LEFT JOIN user_accounts AS a ON s.user_id = a.user_id
    UNION ALL
    SELECT 'user_accounts', unnest(map_entries(MAP {
        'missing_value': age_band || province || registration_date || channel_preference IS NULL
            OR limit_configured + marketing_opt_in + self_excluded IS NULL,
        'bad_channel': channel_preference NOT IN ('online', 'retail'),
        'bad_age_band': age_band NOT IN ('18-25', '26-35', '36-45', '46-55', '56-65', '65+')
    }))
    FROM user_accounts
    UNION ALL
    SELECT 'audit_profiles', unnest(map_entries(MAP {
        'unknown_user': user_id NOT IN (SELECT user_id FROM user_accounts),
        'bad_label': coalesce(synthetic_profile, '') NOT IN ('low', 'medium', 'high')
    }))
    FROM audit_profiles
),
rules(table_name, rule) AS (
    SELECT 'play_sessions', unnest([
        'repeated_id', 'missing_user', 'unknown_user', 'missing_start', 'before_registration', 'bad_channel',
        'short_duration', 'no_bets', 'negative_amount', 'missing_amount'
    ])
    UNION ALL SELECT 'user_accounts', unnest(['missing_value', 'bad_channel', 'bad_age_band'])
    UNION ALL SELECT 'audit_profiles', unnest(['unknown_user', 'bad_label'])
)
SELECT
    rules.table_name,
    rule,
    count(result) AS checked_rows,
    count(*) FILTER (result.value) AS failed_rows,
    failed_rows = 0 AS passed
FROM rules LEFT JOIN checks ON rules.table_name = checks.table_name AND rule = result.key
GROUP BY rules.table_name, rule
