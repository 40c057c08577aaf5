WITH exact AS (
    SELECT DISTINCT
        *,
        amount_wagered::DECIMAL(24, 2) AS wagered,
        amount_won::DECIMAL(24, 2) AS won,
        net_loss::DECIMAL(24, 2) AS lost,
        avg_bet_amount::DECIMAL(24, 2) AS bet
    FROM play_sessions
),
checked AS (
    SELECT
        session_id,
        user_id,
        (hour(session_start) >= 22 OR hour(session_start) <= 3)::INT AS expected_night,
        CASE WHEN wagered - lost < 0 THEN 0 ELSE wagered - lost END AS expected_won,
        CASE WHEN num_bets > 0 THEN amount_wagered / num_bets END AS expected_avg_bet,
        CASE
            WHEN wagered < 0 OR wagered IS NULL THEN NULL
            WHEN lost > wagered THEN wagered
            WHEN lost < -0.9 * wagered THEN -0.9 * wagered
            ELSE lost
        END AS bounded_net_loss,
        if(night_session != expected_night, 1, 0) AS night_wrong,
        if(won != expected_won, 1, 0) AS won_wrong,
        if(num_bets > 0 AND abs(bet * num_bets - wagered) > 0.01 * num_bets, 1, 0) AS avg_bet_wrong,
        if(lost != bounded_net_loss, 1, 0) AS loss_wrong
    FROM exact
)
SELECT * REPLACE (expected_won::DOUBLE AS expected_won, bounded_net_loss::DOUBLE AS bounded_net_loss)
FROM checked
WHERE night_wrong + won_wrong + avg_bet_wrong + loss_wrong > 0
