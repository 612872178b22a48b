WITH days AS (
    SELECT *, row_number() OVER (ORDER BY created_date DESC) AS recency
    FROM {mart_daily_metrics}
    QUALIFY recency <= 30
),
previous AS (SELECT * FROM days WHERE recency = 2)
SELECT max(created_date) AS latest_date,
    count(*)::INT AS day_count,
    sum(days.total_tickets)::BIGINT AS total_tickets,
    arg_max(days.total_tickets, created_date) - (SELECT total_tickets FROM previous) AS tickets_delta,
    avg(days.avg_csat) AS avg_csat,
    avg(days.avg_csat) - (SELECT avg_csat FROM previous) AS csat_delta,
    avg(days.solved_rate) AS solved_rate,
    avg(days.solved_rate) - (SELECT solved_rate FROM previous) AS solved_rate_delta,
    avg(days.sla_breach_rate) AS sla_breach_rate,
    avg(days.sla_breach_rate) - (SELECT sla_breach_rate FROM previous) AS sla_breach_delta
FROM days
