WITH series AS (
    SELECT unnest(['tickets', 'csat', 'solved_rate', 'sla_breach']) AS metric_name, created_date,
        unnest([total_tickets, avg_csat, solved_rate, sla_breach_rate]) AS metric_value
    FROM {view_daily_metrics}
),
averaged AS (
    SELECT *, avg(metric_value) OVER (by_date ROWS 6 PRECEDING) AS moving_avg_7d,
        avg(metric_value) OVER (by_date ROWS 29 PRECEDING) AS moving_avg_30d
    FROM series
    WINDOW by_date AS (PARTITION BY metric_name ORDER BY created_date)
)
SELECT *, CASE WHEN metric_value > moving_avg_7d + 1e-9 THEN 'increasing'
    WHEN metric_value < moving_avg_7d - 1e-9 THEN 'decreasing' ELSE 'stable' END AS trend_direction
FROM averaged
