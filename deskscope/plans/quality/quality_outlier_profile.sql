WITH measures AS {raw_ticket_measures},
fences AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM measures
    GROUP BY column_name
)
SELECT fences.*, min(x)::DOUBLE AS min_value, max(x)::DOUBLE AS max_value,
    count(*) FILTER (x NOT BETWEEN lower_fence AND upper_fence) AS outlier_count,
    outlier_count / greatest(count(is_ticket), 1) AS outlier_rate,
    outlier_rate <= 0.01 AS is_consistent
FROM fences JOIN measures USING (column_name)
GROUP BY column_name, q1, q3, lower_fence, upper_fence
