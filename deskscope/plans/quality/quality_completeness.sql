WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM helpdesk_tickets)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT declared.column_name,
    count(cells.column_name) - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS empty_count,
    count(*) FILTER (cell IN ('N/A', 'NA', 'null', 'None', '-', 'Unknown')) AS placeholder_count,
    null_count + empty_count + placeholder_count AS missing_count,
    coalesce(missing_count / nullif(count(cells.column_name), 0), 1) AS missing_rate,
    missing_rate <= 0.1 AS is_complete,
    missing_rate > 0.5 AS is_critical
FROM (DESCRIBE helpdesk_tickets) AS declared LEFT JOIN cells ON cells.column_name = declared.column_name
GROUP BY declared.column_name
