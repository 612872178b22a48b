SELECT experiment_id, metric_name, count(*) AS entries,
    avg(metric_value) AS mean_value, stddev_pop(metric_value) AS std_value,
    min(metric_value) AS min_value, max(metric_value) AS max_value,
    arg_min(metric_value, entry_id) AS earliest_value, arg_max(metric_value, entry_id) AS latest_value,
    CASE WHEN latest_value > earliest_value THEN 'increasing'
         WHEN latest_value < earliest_value THEN 'decreasing'
         ELSE 'stable' END AS trend
FROM experiment_metrics
WHERE isfinite(metric_value) AND experiment_id IN (SELECT experiment_id FROM experiments)
GROUP BY experiment_id, metric_name
