SELECT queue_name, series_date, tickets,
    avg(tickets) OVER (PARTITION BY queue_name) AS series_mean,
    stddev_samp(tickets) OVER (PARTITION BY queue_name) AS series_std,
    (tickets - series_mean) / nullif(series_std, 0) AS z_score
FROM {queue_daily_series}
QUALIFY abs(z_score) > 3
