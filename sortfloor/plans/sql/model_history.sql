-- Registered models per product and test-program version, newest training first.
SELECT product_type, tp_version, typ, model_type, accuracy, training_date,
       CAST(row_number() OVER (PARTITION BY product_type, tp_version
                               ORDER BY training_date DESC, datetime DESC, path ASC) AS INTEGER) AS rank
FROM model_registry WHERE product_type IS NOT NULL AND tp_version IS NOT NULL
