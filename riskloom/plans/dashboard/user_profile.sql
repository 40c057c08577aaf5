SELECT
    user_id,
    'summary' AS section,
    unnest([1, 2, 3, 4, 5]) AS line,
    unnest(['Risk level', 'High-risk score', 'Unusual behaviour', 'Needs human review', 'What to do']) AS caption,
    unnest([
        ['Bajo', 'Medio', 'Alto'][severity + 1],
        printf('%.3f', risk_score_high),
        if(anomalous, 'Sí', 'No'),
        if(human_review_required = 1, 'Sí', 'No'),
        action_detail
    ]) AS text
FROM {current_rows}
UNION ALL
SELECT user_id, 'drivers', driver_rank, driver_label, printf('%.3f', contribution) FROM {top_drivers}
UNION ALL
SELECT
    user_id,
    'behaviour',
    metric_order,
    [
        'Sessions this week', 'Sessions this month', 'Times the usual frequency', 'Times the usual stake',
        'Deposited this week', 'Deposits this week', 'Net loss this week', 'Net loss this month',
        'Share of night play', 'Quick returns after a loss', 'Minutes per session', 'Minutes of the longest session',
        'Recently cancelled a limit'
    ][metric_order],
    display_value
FROM {behaviour_card}
