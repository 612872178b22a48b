SELECT issue_group_standardized AS issue_group, priority_standardized AS priority, channel,
    count(*) AS ticket_volume,
    100 * avg((status IS NOT DISTINCT FROM 'Solved')::INT) AS solved_rate,
    avg(csat) AS avg_csat,
    avg(first_response_minutes) AS avg_first_response_minutes,
    avg(resolution_minutes) AS avg_resolution_minutes,
    count(*) FILTER (sla_breached) AS sla_breaches
FROM {warehouse_cleaned_tickets}
GROUP BY ALL
