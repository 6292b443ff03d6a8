-- Raised incidents with their text and initial status.
SELECT source_id, batch_date, metric_name, metric_value, threshold_value, severity, title, details, status
FROM incidents_raised
