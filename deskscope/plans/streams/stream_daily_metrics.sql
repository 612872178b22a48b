SELECT created_at::DATE AS created_date,
    count(*) FILTER (on_time) AS total_tickets,
    count(*) FILTER (NOT on_time) AS late_rows,
    count(*) FILTER (on_time AND status = 'Solved') AS solved_count,
    100 * count(*) FILTER (on_time AND sla_breached) / nullif(total_tickets, 0) AS sla_breach_rate,
    avg(csat) FILTER (on_time) AS avg_csat,
    100 * avg((csat <= 2)::INT) FILTER (on_time) AS low_csat_rate,
    median(first_response_minutes) FILTER (on_time) AS median_first_response_minutes,
    median(resolution_minutes) FILTER (on_time) AS median_resolution_minutes
FROM (SELECT *, loaded_at <= created_at + INTERVAL 48 HOUR AS on_time FROM raw_tickets)
WHERE ticket_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY created_date
