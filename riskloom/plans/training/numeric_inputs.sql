SELECT user_id, feature, value
FROM (
    SELECT user_id, COLUMNS(* EXCLUDE (user_id, label_id, age_band, province, channel_preference))::DOUBLE
    FROM {model_input}
)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (user_id))))
