SELECT
    max(run_date) AS run_date,
    count(*) AS users,
    count(*) FILTER (level = 'low') AS low_users,
    count(*) FILTER (level = 'medium') AS medium_users,
    count(*) FILTER (level = 'high') AS high_users,
    low_users / greatest(users, 1) AS low_share,
    medium_users / greatest(users, 1) AS medium_share,
    high_users / greatest(users, 1) AS high_share,
    count(*) FILTER (alerting) AS alerts,
    coalesce(sum(human_review_required) FILTER (alerting), 0)::BIGINT AS human_reviews,
    coalesce(sum(commercial_suppression) FILTER (alerting), 0)::BIGINT AS commercial_suppressions,
    coalesce(sum(audit_required) FILTER (alerting), 0)::BIGINT AS audit_records
FROM {current_rows}
