SELECT
    * EXCLUDE (line_id, file_name, received_at),
    line_id,
    received_at,
    count(*) OVER (PARTITION BY session_id) AS versions
FROM {ingest_session_files}
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC, line_id DESC) = 1
