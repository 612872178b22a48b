WITH tagged AS (
    SELECT experiment_id, unnest(tags) AS tag FROM experiments
    UNION SELECT experiment_id, NULL FROM experiments
),
competitors AS (
    SELECT tag, metric_name, unnest(['maximize', 'minimize']) AS goal,
        experiment_id, experiment_name, latest_value, updated_at
    FROM experiments JOIN tagged USING (experiment_id) JOIN {experiment_metric_summary} USING (experiment_id)
    WHERE status = 'completed'
)
SELECT tag, metric_name, goal, count(*) OVER (PARTITION BY tag, metric_name, goal) AS candidates,
    experiment_id, experiment_name, latest_value AS best_value
FROM competitors
QUALIFY row_number() OVER (
    PARTITION BY tag, metric_name, goal
    ORDER BY if(goal = 'maximize', -latest_value, latest_value), updated_at DESC, experiment_id
) = 1
