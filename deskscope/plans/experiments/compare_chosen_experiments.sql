WITH chosen AS (FROM experiments WHERE experiment_id IN (SELECT experiment_id FROM ab_tickets)),
latest AS (
    SELECT experiment_id, metric_name, arg_max(metric_value, entry_id) AS latest_value
    FROM experiment_metrics WHERE isfinite(metric_value) GROUP BY ALL
)
SELECT experiment_id, metric_name, experiment_name, status, tags, latest_value,
    count(*) OVER (PARTITION BY metric_name) AS candidates,
    first(experiment_id) OVER ranking AS best_experiment_id, first(latest_value) OVER ranking AS best_value
FROM chosen JOIN latest USING (experiment_id)
WHERE (SELECT count(*) FROM chosen) >= 2
WINDOW ranking AS (
    PARTITION BY metric_name
    ORDER BY if(metric_name IN ('loss', 'mae', 'resolution_min', 'sla_breach_rate'), 1, -1) * latest_value,
        experiment_id
)
