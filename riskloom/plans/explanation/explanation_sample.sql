FROM attribution_log
WHERE user_id IN (
    SELECT user_id FROM attribution_log GROUP BY user_id ORDER BY md5('42:' || user_id), user_id LIMIT 2000
)
