-- Newest registry row of each non-pattern artefact name.
SELECT typ, datetime, path, model_type, accuracy, training_date, product_type, tp_version, feature_columns
FROM model_registry WHERE NOT starts_with(typ, 'PR')
QUALIFY row_number() OVER (PARTITION BY typ ORDER BY datetime DESC, path ASC) = 1
