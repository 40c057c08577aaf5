SELECT recommended_action_label, count(*) AS users FROM {current_rows} GROUP BY recommended_action_label
