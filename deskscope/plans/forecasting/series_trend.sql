SELECT queue_name, count(*)::INT AS day_count, regr_slope(tickets, day_index) AS slope,
    7 * slope AS weekly_change, 30 * slope AS monthly_change,
    if(min(tickets) < max(tickets), regr_r2(tickets, day_index), NULL) AS r_squared,
    CASE WHEN abs(slope) < 0.01 THEN 'Stable' WHEN slope > 0 THEN 'Increasing' ELSE 'Decreasing' END AS trend_type,
    CASE WHEN r_squared < 0.3 THEN 'Weak' WHEN r_squared < 0.7 THEN 'Moderate' WHEN r_squared >= 0.7 THEN 'Strong' END
        AS trend_strength,
    if(day_count >= 7, 100 * (avg(tickets) FILTER (days_left < 7) / avg(tickets) FILTER (day_index < 7) - 1), NULL)
        AS moving_avg_change_pct
FROM (SELECT *, max(day_index) OVER (PARTITION BY queue_name) - day_index AS days_left FROM {queue_daily_series})
GROUP BY queue_name
HAVING count(*) > 1
