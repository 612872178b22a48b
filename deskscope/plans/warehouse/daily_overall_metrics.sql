SELECT created_at::DATE AS created_date,
    count(*) AS total_tickets,
    count(*) FILTER (status = 'Solved') AS solved_count,
    100 * solved_count / total_tickets AS solved_rate,
    avg(csat) AS csat_avg,
    100 * avg((csat <= 2)::INT) AS low_csat_rate,
    quantile_cont(resolution_minutes, 0.5) AS resolution_minutes_p50,
    quantile_cont(resolution_minutes, 0.75) AS resolution_minutes_p75,
    quantile_cont(first_response_minutes, 0.5) AS first_response_minutes_p50,
    100 * avg((sla_breached IS TRUE)::INT) FILTER (priority_standardized = 'Critical') AS critical_sla_breach_rate
FROM {warehouse_cleaned_tickets}
GROUP BY created_date
