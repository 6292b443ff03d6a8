-- Final streamed incidents.
SELECT source_id, batch_date, metric_name, metric_value, threshold_value, severity FROM incidents_raised
