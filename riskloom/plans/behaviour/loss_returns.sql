SELECT
    s.session_id,
    s.user_id,
    s.session_start,
    loss.session_start AS previous_loss_start,
    date_diff('second', loss.session_start, s.session_start) / 3600 AS hours_since_loss,
    if(hours_since_loss <= 24, 1, 0) AS is_return,
    s.after_loss_return AS reported_return
FROM {placed_sessions} AS s
ASOF LEFT JOIN (FROM {placed_sessions} WHERE net_loss > 0) AS loss
    ON s.user_id = loss.user_id AND s.session_start > loss.session_start
