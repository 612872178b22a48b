WITH memberships AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        bool_or(sla_breached) AS breached
    FROM {cleaned_landed_tickets}
    GROUP BY ticket_id, created_at
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS tickets, count(*) FILTER (breached) AS breaches, 100 * breaches / tickets AS breach_rate
FROM memberships
GROUP BY window_start
HAVING breach_rate > 5
