SELECT
    feature,
    'numeric' AS kind,
    0::BIGINT AS null_count,
    median(value) AS median,
    avg(value) AS mean,
    stddev_pop(value) AS std
FROM {numeric_inputs}
GROUP BY feature
UNION ALL BY NAME
SELECT
    feature,
    'categorical' AS kind,
    coalesce(sum(users) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    first(value ORDER BY users DESC, value) FILTER (value IS NOT NULL) AS most_frequent,
    count(value) AS categories
FROM (SELECT feature, value, count(*) AS users FROM {text_inputs} GROUP BY ALL)
GROUP BY feature
