WITH durations AS (
    SELECT unnest(['resolution_time_min', 'first_response_time_min']) AS metric_name,
        unnest([resolution_time_min, first_response_time_min]) AS x
    FROM {etl_clean_tickets}
),
ranges AS (SELECT metric_name, min(x) AS lo, max(x) AS hi FROM durations GROUP BY metric_name),
placed AS (
    SELECT metric_name, x, if(hi = lo, 0, least(floor(50 * (x - lo) / (hi - lo)), 49))::INT AS bin_no
    FROM durations JOIN ranges USING (metric_name)
)
SELECT metric_name, bin_no,
    lo + bin_no * (hi - lo) / 50 AS bin_lower,
    lo + (bin_no + 1) * (hi - lo) / 50 AS bin_upper,
    count(x) AS tickets
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges)
LEFT JOIN placed USING (metric_name, bin_no)
GROUP BY ALL
