WITH placed AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY value) - 1 AS below,
        count(*) OVER (PARTITION BY feature) AS n
    FROM {tree_attributions} JOIN {numeric_inputs} USING (user_id, feature)
)
SELECT
    feature,
    floor(10 * below / n)::INT + 1 AS decile,
    count(*) AS users,
    min(value) AS min_value,
    max(value) AS max_value,
    min(contribution) AS min_contribution,
    avg(contribution) AS mean_contribution,
    max(contribution) AS max_contribution
FROM placed
GROUP BY feature, decile
