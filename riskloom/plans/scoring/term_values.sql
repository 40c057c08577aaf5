SELECT user_id, model_terms.*, value AS x FROM model_terms JOIN {numeric_inputs} ON source_column = feature
UNION ALL
SELECT user_id, model_terms.*, if(value = category, 1, 0) FROM model_terms JOIN {text_inputs} ON source_column = feature
UNION ALL
SELECT user_id, model_terms.*, 1 FROM model_terms, user_accounts WHERE source_column = 'intercept'
