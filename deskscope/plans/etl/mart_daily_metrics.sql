SELECT created_date,
    count(ticket_id) AS total_tickets,
    count(*) FILTER (status = 'Solved') AS solved_tickets,
    median(first_response_time_min) AS median_first_response_min,
    quantile_cont(resolution_time_min, 0.75) AS p75_resolution_min,
    avg(csat_score) AS avg_csat,
    100 * avg((csat_score <= 2)::INT) AS low_csat_rate,
    100 * avg(sla_breach::INT) AS sla_breach_rate,
    sum(escalated)::BIGINT AS escalated_count,
    sum(reopened)::BIGINT AS reopened_count,
    100 * solved_tickets / nullif(total_tickets, 0) AS solved_rate
FROM {etl_clean_tickets}
WHERE created_date IS NOT NULL
GROUP BY created_date
