SELECT
    model,
    class_name,
    count(*) FILTER (truth = class_name) AS support,
    count(*) FILTER (level = class_name) AS predicted,
    coalesce(avg((truth = level)::INT) FILTER (level = class_name), 0) AS p,
    coalesce(avg((truth = level)::INT) FILTER (truth = class_name), 0) AS r,
    if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1
FROM {labelled_cases}, unnest(['low', 'medium', 'high']) AS classes(class_name)
GROUP BY model, class_name
