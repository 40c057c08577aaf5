SELECT
    risk_order,
    predicted_risk_label,
    count(user_id) AS users,
    count(user_id) / greatest(sum(count(user_id)) OVER (), 1) AS user_share,
    risk_level_es,
    replace(format('{:,}', users), ',', '.') AS users_display,
    printf('%.1f%%', 100 * user_share) AS share_display
FROM (
    VALUES (0, 'low', 'Bajo'), (1, 'medium', 'Medio'), (2, 'high', 'Alto')
) AS levels(risk_order, predicted_risk_label, risk_level_es)
LEFT JOIN {current_rows} ON level = predicted_risk_label
GROUP BY risk_order, predicted_risk_label, risk_level_es
