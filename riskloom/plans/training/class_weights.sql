WITH counts AS (
    SELECT
        risk_label,
        count(*) AS users,
        floor(users / 4 + 0.5)::BIGINT AS test_users,
        users - test_users AS train_users
    FROM {rule_risk_labels}
    GROUP BY risk_label
)
SELECT
    risk_label,
    list_position(['low', 'medium', 'high'], risk_label) - 1 AS label_id,
    users,
    100 * users / sum(users) OVER () AS user_percent,
    train_users,
    test_users,
    sum(train_users) OVER () / (count(*) OVER () * train_users) AS class_weight
FROM counts
