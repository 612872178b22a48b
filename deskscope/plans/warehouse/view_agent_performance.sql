SELECT agent_id,
    count(*) AS total_tickets,
    count(*) FILTER (status = 'Solved') AS solved_tickets,
    100 * solved_tickets / total_tickets AS solved_rate,
    avg(csat) AS avg_csat,
    avg(first_response_minutes) AS avg_first_response_minutes,
    avg(resolution_minutes) AS avg_resolution_minutes,
    count(*) FILTER (priority_standardized = 'Critical') AS critical_tickets,
    count(*) FILTER (sla_breached) AS sla_breaches
FROM {warehouse_cleaned_tickets}
WHERE agent_id IS NOT NULL
GROUP BY agent_id
