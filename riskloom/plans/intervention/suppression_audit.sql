WITH promotions AS (
    SELECT DISTINCT *, event_time::DATE AS sent_on
    FROM account_events
    WHERE event_type = 'promo_sent' AND user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_id, user_id, event_time, campaign, run_date, level AS predicted_risk_label, risk_score_high
FROM promotions JOIN {live_rows} USING (user_id)
WHERE run_date <= sent_on
QUALIFY run_date = max(run_date) OVER (PARTITION BY event_id) AND commercial_suppression = 1
