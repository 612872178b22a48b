SELECT experiment_id, (row_number() OVER (ORDER BY updated_at DESC, experiment_id))::INT AS list_place,
    experiment_name, tags, updated_at
FROM experiments
WHERE status = 'completed' AND list_has_any(tags, ['routing', 'csat'])
QUALIFY list_place <= 100
