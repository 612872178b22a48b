SELECT experiment_id, experiment_name, status,
    coalesce(len(json_keys(if(json_valid(params), params, NULL))), 0)::INT AS parameter_count,
    coalesce(len(notes), 0)::INT AS note_count,
    count(DISTINCT metric_name) AS metric_count, count(entry_id) AS entry_count
FROM experiments LEFT JOIN experiment_metrics USING (experiment_id)
GROUP BY ALL
