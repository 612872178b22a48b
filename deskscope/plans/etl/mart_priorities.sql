SELECT priority,
    count(ticket_id) AS total_tickets,
    avg(first_response_time_min) AS avg_first_response_min,
    avg(resolution_time_min) AS avg_resolution_min,
    avg(csat_score) AS avg_csat,
    100 * avg(sla_breach::INT) AS sla_breach_rate,
    list_position(['Critical', 'High', 'Medium', 'Low'], priority) AS priority_order
FROM {etl_clean_tickets}
GROUP BY priority
