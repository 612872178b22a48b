SELECT agent_id, agent_name,
    count(ticket_id) AS tickets_handled,
    avg(first_response_time_min) AS avg_first_response_min,
    avg(resolution_time_min) AS avg_resolution_min,
    avg(csat_score) AS avg_csat,
    100 * avg((status = 'Solved')::INT) AS solved_rate,
    100 * avg(escalated) AS escalation_rate
FROM {etl_clean_tickets}
WHERE agent_id IS NOT NULL
GROUP BY agent_id, agent_name
