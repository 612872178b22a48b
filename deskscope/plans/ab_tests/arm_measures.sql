-- Every finite measure of the two arms, one per row.
SELECT * FROM (
    SELECT experiment_id, experiment_group AS arm,
        unnest(['csat_score', 'resolution_time_min', 'first_response_min']) AS metric_name,
        unnest([csat_score, resolution_time_min, first_response_min]) AS x
    FROM ab_tickets
)
WHERE arm IN ('control', 'variant') AND isfinite(x)
