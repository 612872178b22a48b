WITH placed AS (
    SELECT experiment_id, metric_name, latest_value, row_number() OVER (
        PARTITION BY metric_name
        ORDER BY if(metric_name IN ('accuracy', 'avg_csat', 'f1'), -latest_value, latest_value), experiment_id
    ) AS place
    FROM {experiment_metric_summary}
    WHERE metric_name IN ('accuracy', 'avg_csat', 'f1', 'loss', 'mae', 'resolution_min', 'sla_breach_rate')
)
SELECT experiment_id, experiment_name, status,
    max(latest_value) FILTER (metric_name = 'accuracy') AS accuracy,
    max(latest_value) FILTER (metric_name = 'avg_csat') AS avg_csat,
    max(latest_value) FILTER (metric_name = 'f1') AS f1,
    max(latest_value) FILTER (metric_name = 'loss') AS loss,
    max(latest_value) FILTER (metric_name = 'mae') AS mae,
    max(latest_value) FILTER (metric_name = 'resolution_min') AS resolution_min,
    max(latest_value) FILTER (metric_name = 'sla_breach_rate') AS sla_breach_rate,
    coalesce(string_agg(metric_name, ',' ORDER BY metric_name) FILTER (place = 1), '') AS best_in
FROM experiments LEFT JOIN placed USING (experiment_id)
GROUP BY experiment_id, experiment_name, status
