SELECT entry_id, experiment_id, experiment_name, metric_name, metric_value, step, logged_at
FROM experiment_metrics JOIN experiments USING (experiment_id)
