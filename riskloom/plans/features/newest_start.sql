SELECT max(session_start) AS c FROM play_sessions
