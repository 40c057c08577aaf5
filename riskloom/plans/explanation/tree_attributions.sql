-- Shapley's formula as it stands: for every leaf and player, all coalitions of the other players on its path.
WITH leaves AS (FROM model_leaves WHERE class_label = 'high'),
steps AS (SELECT leaf_id, leaf_value, unnest(splits, recursive := true) FROM leaves),
players AS (
    SELECT
        user_id, leaf_id, leaf_value, feature,
        bool_and((value < threshold) = goes_left)::INT AS met,
        product(share) AS share
    FROM steps JOIN {numeric_inputs} USING (feature)
    GROUP BY ALL
),
games AS (
    SELECT
        user_id,
        leaf_id,
        leaf_value,
        list(feature ORDER BY feature) AS features,
        list(met ORDER BY feature) AS met,
        list(share ORDER BY feature) AS shares
    FROM players
    GROUP BY ALL
),
coalitions AS (
    SELECT *, unnest(range(1 << len(met))) AS coalition
    FROM (
        SELECT *, unnest(generate_series(1, len(met))) AS player
        FROM (SELECT leaf_id, leaf_value, features, met, any_value(shares) AS shares FROM games GROUP BY ALL)
    )
),
payoffs AS (
    SELECT
        leaf_id,
        met,
        features[player] AS feature,
        sum(
            factorial(bit_count(coalition)::INT) * factorial((len(met) - bit_count(coalition) - 1)::INT)
            / factorial(len(met)::INT) * leaf_value
            * list_product([
                CASE
                    WHEN j = player THEN met[j] - shares[j]
                    WHEN (coalition >> (j - 1)) & 1 = 1 THEN met[j]
                    ELSE shares[j]
                END
                FOR j IN generate_series(1, len(met))
            ])
        ) AS payoff
    FROM coalitions
    WHERE (coalition >> (player - 1)) & 1 = 0
    GROUP BY ALL
),
constants AS (
    SELECT
        sum(leaf_value * coalesce(list_product([split.share FOR split IN splits]), 1)) AS base_value,
        coalesce(sum(leaf_value) FILTER (len(splits) = 0), 0) AS unconditional
    FROM leaves
),
margins AS (SELECT user_id, sum(leaf_value * list_min(met)) AS conditional FROM games GROUP BY user_id),
totals AS (SELECT user_id, feature, sum(payoff) AS total FROM games JOIN payoffs USING (leaf_id, met) GROUP BY ALL)
SELECT
    user_id,
    feature,
    if(abs(total) <= 1e-12, 0, total) AS contribution,
    base_value,
    unconditional + conditional AS margin_high
FROM totals JOIN margins USING (user_id), constants
