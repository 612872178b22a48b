SELECT filter_name, filter_value, count(*) AS tickets
FROM (
    SELECT unnest(['channel', 'priority', 'issue_type']) AS filter_name,
        unnest([channel, priority, issue_type]) AS filter_value
    FROM {etl_clean_tickets}
)
WHERE filter_value IS NOT NULL
GROUP BY ALL
