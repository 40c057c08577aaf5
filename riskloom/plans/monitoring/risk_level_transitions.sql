WITH moves AS (
    SELECT
        coalesce(later.run, earlier.run + 1) AS run,
        coalesce(earlier.level, 'unscored') AS from_level,
        coalesce(later.level, 'unscored') AS to_level,
        abs(later.risk_score_high - earlier.risk_score_high) AS change
    FROM {live_rows} AS earlier
    FULL JOIN {live_rows} AS later ON earlier.user_id = later.user_id AND earlier.run + 1 = later.run
)
SELECT
    run_date,
    from_level,
    to_level,
    count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY run_date, from_level) AS from_share,
    avg(change) AS mean_abs_change
FROM moves JOIN (SELECT DISTINCT run, run_date FROM {live_rows} WHERE run > 1) USING (run)
GROUP BY run_date, from_level, to_level
