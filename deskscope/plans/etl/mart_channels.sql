SELECT channel,
    count(ticket_id) AS total_tickets,
    avg(first_response_time_min) AS avg_first_response_min,
    avg(resolution_time_min) AS avg_resolution_min,
    avg(csat_score) AS avg_csat
FROM {etl_clean_tickets}
WHERE channel IS NOT NULL
GROUP BY channel
