SELECT
    model,
    run_date,
    bin::INT AS bin,
    count(*) FILTER (least(floor(10 * risk_score_high), 9) = bin) AS users,
    users / count(*) AS user_share
FROM score_log, range(10) AS bins(bin)
GROUP BY model, run_date, bin
