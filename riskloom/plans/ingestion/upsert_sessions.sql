WITH winners AS (SELECT * EXCLUDE (line_id, versions) FROM {stream_feed_upsert}),
same AS (SELECT * EXCLUDE (received_at) FROM winners INTERSECT SELECT * EXCLUDE (received_at) FROM play_sessions)
SELECT DISTINCT *, 'kept' AS merge_action FROM play_sessions WHERE session_id NOT IN (SELECT session_id FROM winners)
UNION ALL
SELECT
    *,
    CASE
        WHEN session_id IN (SELECT session_id FROM same) THEN 'unchanged'
        WHEN session_id IN (SELECT session_id FROM play_sessions) THEN 'updated'
        ELSE 'inserted'
    END
FROM winners
