WITH cleaned AS (SELECT *, loaded_at < TIMESTAMP '2024-06-01' AS is_early FROM {cleaned_landed_tickets}),
view_keys (view_name, early, total) AS (
    SELECT 'view_agent_performance', count(*) FILTER (is_early), count(*)
    FROM cleaned WHERE agent_id IS NOT NULL GROUP BY agent_id
    UNION ALL SELECT 'view_daily_metrics', count(*) FILTER (is_early), count(*)
    FROM cleaned GROUP BY created_at::DATE
    UNION ALL SELECT 'view_issue_performance', count(*) FILTER (is_early), count(*)
    FROM cleaned GROUP BY issue_group_standardized, priority_standardized, channel
    UNION ALL SELECT 'view_hourly_patterns', count(*) FILTER (is_early), count(*)
    FROM cleaned GROUP BY hour(created_at), dayofweek(created_at), issue_group_standardized
)
SELECT view_name,
    count(*) FILTER (early > 0) AS rows_before,
    count(total) AS rows_after,
    count(*) FILTER (early = 0) AS inserted,
    count(*) FILTER (early > 0 AND total > early) AS updated,
    count(*) FILTER (total = early) AS unchanged,
    coalesce(sum(total), 0)::BIGINT AS tickets
FROM (VALUES ('view_agent_performance'), ('view_daily_metrics'), ('view_issue_performance'), ('view_hourly_patterns'))
    AS all_views (view_name)
LEFT JOIN view_keys USING (view_name)
GROUP BY view_name
