WITH runs AS (
    SELECT model, run_date, lag(run_date) OVER by_run AS previous_run_date, count(*) AS users,
        avg(risk_score_high) AS mean_score, lag(avg(risk_score_high)) OVER by_run AS previous_mean_score
    FROM score_log
    GROUP BY model, run_date
    WINDOW by_run AS (PARTITION BY model ORDER BY run_date)
),
shares AS (
    SELECT
        model,
        run_date,
        greatest(user_share, 0.0001) AS q,
        lag(q) OVER (PARTITION BY model, bin ORDER BY run_date) AS p
    FROM {score_histogram}
),
paired AS (
    SELECT runs.model, runs.run_date, risk_score_high, scores.run_date = runs.run_date AS is_later
    FROM runs JOIN score_log AS scores
        ON runs.model = scores.model AND scores.run_date IN (runs.run_date, previous_run_date)
    WHERE previous_run_date IS NOT NULL
),
gaps AS (
    SELECT
        model,
        run_date,
        count(*) FILTER (is_later) OVER at_most / count(*) FILTER (is_later) OVER whole
            - count(*) FILTER (NOT is_later) OVER at_most / count(*) FILTER (NOT is_later) OVER whole AS gap
    FROM paired
    WINDOW whole AS (PARTITION BY model, run_date), at_most AS (PARTITION BY model, run_date ORDER BY risk_score_high)
)
FROM runs
JOIN (SELECT model, run_date, sum((q - p) * ln(q / p)) AS psi FROM shares GROUP BY ALL) USING (model, run_date)
JOIN (SELECT model, run_date, max(abs(gap)) AS ks_distance FROM gaps GROUP BY ALL) USING (model, run_date)
