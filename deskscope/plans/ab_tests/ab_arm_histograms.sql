WITH measures AS {arm_measures},
ranges AS (SELECT experiment_id, metric_name, min(x) AS low, max(x) - min(x) AS span FROM measures GROUP BY ALL),
bins AS (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges),
binned AS (
    SELECT experiment_id, metric_name, arm, if(span = 0, 0, least(floor(50 * (x - low) / span), 49))::INT AS bin_no
    FROM measures JOIN ranges USING (experiment_id, metric_name)
)
SELECT experiment_id, metric_name, bin_no,
    low + bin_no * span / 50 AS bin_lower, low + (bin_no + 1) * span / 50 AS bin_upper,
    count(*) FILTER (arm = 'control') AS control_tickets, count(*) FILTER (arm = 'variant') AS variant_tickets
FROM bins LEFT JOIN binned USING (experiment_id, metric_name, bin_no)
GROUP BY experiment_id, metric_name, bin_no, low, span
