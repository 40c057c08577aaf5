WITH pairs AS (
    SELECT
        user_id,
        [
            [recent.sessions, base.sessions / (90 / 7)],
            [recent.avg_wagered_per_session, past.avg_wagered_per_session],
            [recent.deposit_amount, base.deposit_amount / (90 / 7)],
            [greatest(recent.net_loss, 0), greatest(base.net_loss, 0) / (90 / 7)]
        ] AS pairs
    FROM (FROM {window_measures} WHERE window_name = '7d') AS recent
    JOIN (FROM {window_measures} WHERE window_name = 'hist_90d_before_7d') AS base USING (user_id)
    JOIN (FROM {window_measures} WHERE window_name = 'hist_before_7d') AS past USING (user_id)
),
ratios AS (
    SELECT user_id, [if(quotient > 0, least(quotient, 10), 0) FOR quotient IN quotients] AS ratio
    FROM (SELECT user_id, [p[1] / nullif(p[2] + 1e-6, 0) FOR p IN pairs] AS quotients FROM pairs)
)
SELECT
    user_id,
    ratio[1] AS frequency_increase_ratio,
    ratio[2] AS stake_increase_ratio,
    ratio[3] AS deposit_increase_ratio,
    ratio[4] AS loss_increase_ratio
FROM ratios
