SELECT DISTINCT * FROM play_sessions WHERE user_id IS NOT NULL AND session_start IS NOT NULL
