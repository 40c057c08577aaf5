WITH aged AS (
    SELECT *, date_diff('second', session_start, cutoff) / 86400 AS age
    FROM (
        SELECT user_id, c - to_days(7 * back::INT) AS cutoff
        FROM user_accounts, {newest_start}, range(12) AS weeks(back)
        WHERE c IS NOT NULL
    )
    LEFT JOIN play_sessions USING (user_id)
),
measures AS (
    SELECT
        user_id,
        cutoff,
        count(*) FILTER (in_week) AS sessions_7d,
        coalesce(sum(net_loss::DECIMAL(18, 2)) FILTER (in_week), 0)::DOUBLE AS net_loss_7d,
        coalesce(sum(deposit_amount::DECIMAL(18, 2)) FILTER (in_week), 0)::DOUBLE AS deposits_7d,
        count(*) FILTER (in_base) / (90 / 7) AS usual_sessions,
        greatest(sum(net_loss::DECIMAL(18, 2)) FILTER (in_base), 0)::DOUBLE / (90 / 7) AS usual_loss,
        coalesce(sum(deposit_amount::DECIMAL(18, 2)) FILTER (in_base), 0)::DOUBLE / (90 / 7) AS usual_deposits,
        sum(after_loss_return) FILTER (in_month) >= 2 AS chases,
        avg(night_session) FILTER (in_month) >= 0.30 AND count(*) FILTER (in_month) >= 3 AS plays_at_night,
        avg(session_duration_min) FILTER (in_month) >= 60 OR max(session_duration_min) FILTER (in_month) >= 120
            AS plays_long
    FROM (
        SELECT *, age >= 0 AND age < 7 AS in_week, age >= 0 AND age < 30 AS in_month, age >= 7 AND age < 97 AS in_base
        FROM aged
    )
    GROUP BY user_id, cutoff
)
SELECT
    user_id,
    cutoff,
    sessions_7d,
    net_loss_7d,
    (
        if(net_loss_7d / (usual_loss + 1e-6) >= 1.75 AND net_loss_7d >= 50, 2, 0)
        + if(sessions_7d / (usual_sessions + 1e-6) >= 1.75 AND sessions_7d >= 3, 1.5, 0)
        + if(deposits_7d / (usual_deposits + 1e-6) >= 1.75 AND deposits_7d >= 50, 1.5, 0)
        + if(chases, 2, 0) + if(plays_at_night, 1, 0) + if(plays_long, 1.5, 0)
        + if(cancelled_limit_recently = 1, 2.5, 0)
    )::DOUBLE AS risk_score_rule,
    CASE WHEN risk_score_rule >= 6 THEN 'high' WHEN risk_score_rule >= 1.5 THEN 'medium' ELSE 'low' END AS risk_label
FROM measures LEFT JOIN audit_profiles USING (user_id)
