WITH measures AS (
    SELECT channel, column_name AS metric_name, x::DOUBLE AS x,
        x - avg(x) OVER (PARTITION BY channel, column_name) AS deviation,
        count(*) OVER (PARTITION BY channel, column_name, x) AS occurrences
    FROM {raw_ticket_measures}
    WHERE x IS NOT NULL
)
SELECT channel, metric_name, count(*) AS n, avg(x) AS mean, median(x) AS median,
    first(x ORDER BY occurrences DESC, x) AS mode_value,
    stddev_samp(x) AS std, var_samp(x) AS variance,
    min(x) AS min_value, max(x) AS max_value, max(x) - min(x) AS value_range,
    quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
    avg(deviation ^ 3) / nullif(var_pop(x), 0) ^ 1.5 AS skewness,
    avg(deviation ^ 4) / nullif(var_pop(x), 0) ^ 2 - 3 AS kurtosis,
    100 * stddev_samp(x) / nullif(avg(x), 0) AS cv_pct,
    stddev_samp(x) / sqrt(count(*)) AS sem,
    quantile_cont(x, 0.05) AS p5, quantile_cont(x, 0.10) AS p10, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.90) AS p90, quantile_cont(x, 0.95) AS p95,
    quantile_cont(x, 0.99) AS p99
FROM measures
GROUP BY channel, metric_name
