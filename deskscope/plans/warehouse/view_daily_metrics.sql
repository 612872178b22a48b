SELECT created_at::DATE AS created_date,
    count(*) AS total_tickets,
    count(*) FILTER (status = 'Solved') AS solved_count,
    100 * solved_count / total_tickets AS solved_rate,
    avg(csat) AS avg_csat,
    100 * avg((csat <= 2)::INT) AS low_csat_rate,
    median(first_response_minutes) AS median_first_response_minutes,
    median(resolution_minutes) AS median_resolution_minutes,
    100 * avg((sla_breached IS TRUE)::INT) AS sla_breach_rate
FROM {warehouse_cleaned_tickets}
GROUP BY created_date
