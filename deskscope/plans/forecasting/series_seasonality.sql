SELECT queue_name, count(*)::INT AS day_count,
    if(var_pop(seasonal + residual) >= 1e-18, greatest(1 - var_pop(residual) / var_pop(seasonal + residual), 0), 0)
        AS seasonal_strength,
    seasonal_strength > 0.1 AS has_seasonality, max(seasonal) AS peak_factor, min(seasonal) AS trough_factor
FROM {queue_daily_series} LEFT JOIN {series_decomposition} USING (queue_name, series_date)
GROUP BY queue_name
