SELECT created_at::DATE AS created_date, issue_group_standardized AS issue_group,
    priority_standardized AS priority, channel,
    count(*) AS ticket_volume,
    count(*) FILTER (status = 'Solved') AS solved_count,
    avg(csat) AS csat_avg,
    count(*) FILTER (csat <= 2) AS low_csat_count,
    count(*) FILTER (priority_standardized = 'Critical') AS critical_count,
    quantile_cont(resolution_minutes, 0.5) AS resolution_minutes_p50,
    quantile_cont(resolution_minutes, 0.75) AS resolution_minutes_p75,
    quantile_cont(resolution_minutes, 0.9) AS resolution_minutes_p90,
    quantile_cont(first_response_minutes, 0.5) AS first_response_minutes_p50,
    quantile_cont(first_response_minutes, 0.75) AS first_response_minutes_p75
FROM {warehouse_cleaned_tickets}
GROUP BY ALL
