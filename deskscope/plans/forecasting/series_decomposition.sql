WITH centred AS (
    SELECT *, if(count(*) OVER around = 7, avg(tickets) OVER around, NULL) AS centred_mean
    FROM {queue_daily_series}
    WINDOW around AS (PARTITION BY queue_name ORDER BY day_index ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(*) OVER (PARTITION BY queue_name) >= 28
),
smoothed AS (
    SELECT *, (centred_mean + lag(centred_mean) OVER (PARTITION BY queue_name ORDER BY day_index)) / 2 AS raw_trend
    FROM centred
)
SELECT queue_name, series_date, tickets,
    coalesce(last_value(raw_trend IGNORE NULLS) OVER so_far, last_value(raw_trend IGNORE NULLS) OVER to_come) AS trend,
    avg(tickets - raw_trend) OVER (PARTITION BY queue_name, isodow(series_date)) AS seasonal,
    coalesce(tickets - raw_trend - seasonal, 0) AS residual
FROM smoothed
WINDOW so_far AS (PARTITION BY queue_name ORDER BY day_index),
    to_come AS (PARTITION BY queue_name ORDER BY day_index DESC)
