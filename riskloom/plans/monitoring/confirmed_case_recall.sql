WITH cases AS (
    SELECT user_id, event_type AS case_type, min(event_time) AS case_time
    FROM account_events
    WHERE event_type = 'self_exclusion' AND user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT user_id, 'upheld_review', min(closed_at)
    FROM alert_reviews
    WHERE trim(lower(outcome), ' ') IN ('confirmed', 'escalated') AND closed_at >= opened_at
    GROUP BY user_id
)
SELECT
    cases.*,
    latest.run_date,
    latest.level AS predicted_risk_label,
    latest.risk_score_high,
    CASE
        WHEN latest.run_date IS NULL THEN 'unscored'
        WHEN latest.alerting THEN 'alerted'
        WHEN episode.opened_on IS NOT NULL THEN 'lapsed'
        ELSE 'missed'
    END AS detection,
    if(latest.alerting, case_time::DATE - episode.opened_on, NULL)::INTEGER AS lead_days
FROM cases
LEFT JOIN {live_rows} latest ON latest.user_id = cases.user_id AND latest.run_date <= case_time::DATE
LEFT JOIN {alert_register_merge} episode ON episode.user_id = cases.user_id AND episode.opened_on <= case_time::DATE
QUALIFY row_number() OVER (PARTITION BY cases.user_id, case_type ORDER BY latest.run_date DESC, opened_on DESC) = 1
