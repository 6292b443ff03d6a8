-- A drift warning for every batch of a registered source whose declared signature differs.
SELECT source_id, batch_date, 'schema_drift_flag' AS metric_name, 1.0::double AS metric_value,
       0.0::double AS threshold_value, 'warning' AS severity
FROM metrics WHERE schema_drift_flag
