SELECT experiment_id, arm, metric_name, count(*) AS n, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT experiment_id, unnest([arm, 'both']) AS arm, metric_name, x FROM {arm_measures})
GROUP BY experiment_id, arm, metric_name
