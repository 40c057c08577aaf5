WITH per_user AS (
    SELECT
        period,
        [
            count(session_id),
            sum(amount_wagered::DECIMAL(18, 2)),
            sum(net_loss::DECIMAL(18, 2)),
            sum(deposit_amount::DECIMAL(18, 2)),
            sum(after_loss_return),
            max(session_duration_min)
        ] AS measures
    FROM (FROM user_accounts, {newest_start}, (VALUES ('earlier', 30), ('later', 0)) AS periods(period, back)) AS users
    LEFT JOIN play_sessions AS s
        ON s.user_id = users.user_id AND session_start > c - to_days(back + 30) AND session_start <= c - to_days(back)
    GROUP BY users.user_id, period
),
observed AS (
    SELECT
        period,
        unnest([
            'sessions', 'total_wagered', 'net_loss', 'deposit_amount', 'loss_chasing_events', 'max_session_duration'
        ]) AS feature,
        coalesce(unnest(measures), 0)::DOUBLE AS value
    FROM per_user
),
edges AS (
    SELECT feature, list_distinct([sorted[ceil(k * len(sorted) / 10)::INT] FOR k IN range(1, 10)]) AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM observed WHERE period = 'earlier' GROUP BY feature)
),
shares AS (
    SELECT
        feature,
        len(edges)::INT + 1 AS bins,
        len([edge FOR edge IN edges IF edge < value]) AS bin,
        greatest(count(*) FILTER (period = 'earlier') / (SELECT count(*) FROM user_accounts), 0.0001) AS p,
        greatest(count(*) FILTER (period = 'later') / (SELECT count(*) FROM user_accounts), 0.0001) AS q
    FROM observed JOIN edges USING (feature)
    GROUP BY feature, bins, bin
),
means AS (
    SELECT
        feature,
        avg(value) FILTER (period = 'earlier') AS earlier_mean,
        avg(value) FILTER (period = 'later') AS later_mean
    FROM observed
    GROUP BY feature
)
SELECT feature, bins, earlier_mean, later_mean, sum((q - p) * ln(q / p)) AS psi
FROM shares JOIN means USING (feature)
GROUP BY ALL
