WITH cleaned AS {warehouse_cleaned_tickets},
contacts AS (
    SELECT created_at - lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at, ticket_id) AS pause
    FROM (SELECT DISTINCT customer_id, created_at, ticket_id FROM cleaned WHERE customer_id IS NOT NULL)
)
SELECT count(*) AS total_tickets,
    avg((status IS NOT DISTINCT FROM 'Solved')::INT) AS solved_rate,
    trunc(quantile_cont(first_response_minutes, 0.5))::BIGINT AS median_first_response_minutes,
    trunc(quantile_cont(resolution_minutes, 0.75))::BIGINT AS p75_resolution_minutes,
    avg(csat) AS csat_avg,
    avg((csat <= 2)::INT) AS low_csat_rate,
    (SELECT avg(((pause <= INTERVAL 168 HOURS) IS TRUE)::INT) FROM contacts) AS repeat_contact_7d_rate,
    avg((sla_breached IS TRUE)::INT) FILTER (priority_standardized = 'Critical') AS critical_sla_breach_rate
FROM cleaned
