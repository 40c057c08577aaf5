SELECT
    user_id,
    term AS feature,
    x AS feature_value,
    coef_high * (x - avg(x) OVER (PARTITION BY term)) / spread AS contribution
FROM {term_values}
WHERE source_column != 'intercept'
