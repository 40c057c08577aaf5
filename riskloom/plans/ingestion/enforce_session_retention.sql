WITH judged AS (
    SELECT
        user_id,
        session_start,
        coalesce(coalesce(session_start, received_at)::DATE < max(session_start) OVER ()::DATE - 97, false) AS expired
    FROM play_sessions
),
counts AS (
    SELECT
        user_id,
        count(*) FILTER (expired) AS removed,
        count(*) FILTER (NOT expired) AS kept,
        min(session_start) FILTER (NOT expired) AS oldest_kept_start
    FROM judged
    GROUP BY user_id
)
SELECT
    user_id,
    coalesce(removed, 0) AS removed_sessions,
    coalesce(kept, 0) AS kept_sessions,
    oldest_kept_start,
    COLUMNS('_hist_before_7d$'),
    days_since_last_session,
    stake_increase_ratio,
    cooling_off_used,
    risk_label
FROM {build_user_features} LEFT JOIN counts USING (user_id)
