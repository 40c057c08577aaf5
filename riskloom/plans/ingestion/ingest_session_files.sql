WITH fields AS (
    SELECT *, [nullif(field, '') FOR field IN string_split(line, ',')] AS f FROM session_feed
)
SELECT
    line_id,
    file_name,
    f[1] AS session_id,
    f[2] AS user_id,
    try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS session_start,
    f[4] AS channel,
    f[5] AS product_type,
    try_cast(f[6] AS INT) AS session_duration_min,
    try_cast(f[7] AS DOUBLE) AS amount_wagered,
    try_cast(f[8] AS DOUBLE) AS amount_won,
    try_cast(f[9] AS DOUBLE) AS net_loss,
    try_cast(f[10] AS INT) AS num_bets,
    try_cast(f[11] AS DOUBLE) AS avg_bet_amount,
    try_cast(f[12] AS DOUBLE) AS deposit_amount,
    try_cast(f[13] AS INT) AS deposit_count,
    try_cast(f[14] AS INT) AS night_session,
    try_cast(f[15] AS INT) AS after_loss_return,
    received_at
FROM fields
WHERE len(f) = 15
    AND f[1] != 'session_id'
    AND f[2] IS NOT NULL
    AND strftime(session_start, '%Y-%m-%d %H:%M:%S') = f[3] AND year(session_start) BETWEEN 1 AND 9999
    AND list_bool_and([coalesce(f[i], '0') SIMILAR TO '-?[0-9]{1,9}' FOR i IN [6, 10, 13]])
    AND list_bool_and([coalesce(f[i], '0') SIMILAR TO '-?[0-9]{1,9}(\.[0-9]{1,2})?' FOR i IN [7, 8, 9, 11, 12]])
    AND list_bool_and([coalesce(f[i], '0') IN ('0', '1') FOR i IN [14, 15]])
