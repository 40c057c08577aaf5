SELECT
    user_id,
    feature AS metric,
    list_position([
        'sessions_7d', 'sessions_30d', 'frequency_increase_ratio', 'stake_increase_ratio', 'deposit_amount_7d',
        'deposit_count_7d', 'net_loss_7d', 'net_loss_30d', 'night_sessions_ratio_30d', 'loss_chasing_events_30d',
        'avg_session_duration_30d', 'max_session_duration_30d', 'cancelled_limit_recently'
    ], feature) AS metric_order,
    value,
    CASE
        WHEN feature IN ('deposit_amount_7d', 'net_loss_7d', 'net_loss_30d')
            THEN if(value < 0, '-', '') || replace(format('{:,}', printf('%.0f', abs(value))::BIGINT), ',', '.') || ' €'
        WHEN feature IN ('frequency_increase_ratio', 'stake_increase_ratio', 'night_sessions_ratio_30d')
            THEN printf('%.2f', value)
        WHEN feature = 'cancelled_limit_recently' THEN if(value = 1, 'Sí', 'No')
        ELSE printf('%.0f', value)
    END AS display_value
FROM {numeric_inputs}
WHERE metric_order IS NOT NULL
