SELECT
    user_id,
    min(run_date) AS suppressed_since,
    max(run_date) AS last_scored_on,
    coalesce(max(marketing_opt_in), 0) AS marketing_opt_in
FROM {live_rows} AS scored LEFT JOIN user_accounts USING (user_id)
WHERE NOT EXISTS (
    FROM {live_rows} AS later
    WHERE later.user_id = scored.user_id AND later.run_date >= scored.run_date AND later.commercial_suppression = 0
)
GROUP BY user_id
