WITH queues AS (
    SELECT queue_name, count(*) FILTER (csat_score >= 4) / count(*) AS p, 1.05::DOUBLE * p AS q, (p + q) / 2 AS m,
        count(*) AS tickets, max(ticket_created_at::DATE) - min(ticket_created_at::DATE) + 1 AS day_count
    FROM helpdesk_tickets
    WHERE queue_name IS NOT NULL AND ticket_created_at IS NOT NULL AND csat_score IS NOT NULL
    GROUP BY queue_name
),
sizes AS (
    SELECT *, CASE WHEN p > 0 AND q <= 1
        THEN ((1.959964 * sqrt(2 * m * (1 - m)) + 0.841621 * sqrt(p * (1 - p) + q * (1 - q))) / (q - p)) ^ 2 END AS n
    FROM queues
)
SELECT queue_name, p AS baseline_rate, q AS target_rate, tickets / day_count AS daily_volume,
    ceil(n)::BIGINT AS n_per_group, ceil(2 * n)::BIGINT AS total_sample,
    ceil(total_sample * day_count / tickets)::BIGINT AS duration_days
FROM sizes
