WITH pairs AS (
    FROM unnest([1, 1.5, 2, 3]::DOUBLE[]) AS m(medium_from), unnest([4.5, 6, 7.5]::DOUBLE[]) AS h(high_from)
),
relabelled AS (
    SELECT
        *,
        CASE
            WHEN risk_score_rule < medium_from THEN 'low'
            WHEN risk_score_rule >= high_from THEN 'high'
            ELSE 'medium'
        END AS label
    FROM (FROM pairs, {rule_risk_labels}) LEFT JOIN audit_profiles USING (user_id)
)
SELECT
    medium_from,
    high_from,
    count(*) FILTER (label = 'low') AS low_users,
    count(*) FILTER (label = 'medium') AS medium_users,
    count(*) FILTER (label = 'high') AS high_users,
    count(*) FILTER (label != risk_label) AS changed_users,
    count(*) FILTER (synthetic_profile IN ('low', 'medium', 'high')) AS audited_users,
    count(*) FILTER (synthetic_profile = label) AS agreeing_users
FROM pairs LEFT JOIN relabelled USING (medium_from, high_from)
GROUP BY medium_from, high_from
