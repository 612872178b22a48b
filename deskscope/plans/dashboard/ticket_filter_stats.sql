SELECT channel, priority, issue_type,
    count(*) AS total_tickets,
    avg(resolution_time_min) AS avg_resolution_min,
    avg(first_response_time_min) AS avg_first_response_min,
    avg(csat_score) AS avg_csat,
    quantile_cont(resolution_time_min, 0.9) AS p90_resolution_min,
    quantile_cont(first_response_time_min, 0.5) AS p50_first_response_min
FROM {etl_clean_tickets}
GROUP BY CUBE (channel, priority, issue_type)
HAVING (grouping(channel) = 1 OR channel IS NOT NULL) AND count(*) > 0
