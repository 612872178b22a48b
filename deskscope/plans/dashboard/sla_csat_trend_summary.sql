WITH tickets AS {etl_clean_tickets},
days AS (
    SELECT *, 100 * (sla_breach_rate / nullif(lag(sla_breach_rate) OVER by_date, 0) - 1) AS breach_change,
        100 * (avg_csat / nullif(lag(avg_csat) OVER by_date, 0) - 1) AS csat_change
    FROM {mart_daily_metrics}
    WINDOW by_date AS (ORDER BY created_date)
)
SELECT (SELECT count(*) FILTER (sla_breach) FROM tickets) AS total_breaches,
    (SELECT 100 * avg(sla_breach::INT) FROM tickets) AS breach_rate,
    avg(breach_change) AS breach_change_pct,
    avg(csat_change) AS csat_change_pct,
    nullif(corr(total_tickets, avg_csat), 'NaN'::DOUBLE) AS volume_csat_corr,
    nullif(corr(total_tickets, solved_rate), 'NaN'::DOUBLE) AS volume_solved_corr
FROM days
