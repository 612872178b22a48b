WITH counted (column_name, checks, passing) AS (
    SELECT 'priority', count(*), count(*) FILTER (priority IN ('Low', 'Medium', 'High', 'Critical'))
    FROM helpdesk_tickets
    UNION ALL SELECT 'status', count(*), count(*) FILTER (status IN ('Open', 'Pending', 'Solved', 'Closed'))
    FROM helpdesk_tickets
    UNION ALL SELECT 'csat_score', count(*), count(*) FILTER (csat_score BETWEEN 1 AND 5)
    FROM helpdesk_tickets
    UNION ALL SELECT 'customer_email', count(*),
        count(*) FILTER (regexp_matches(customer_email, '^[A-Za-z0-9._+-]+@[A-Za-z0-9-]+[.][A-Za-z]+'))
    FROM helpdesk_tickets
    UNION ALL SELECT 'date_of_purchase', count(*),
        count(*) FILTER (strftime(try_cast(date_of_purchase AS DATE), '%Y-%m-%d') = date_of_purchase)
    FROM {ingest_portal_export} WHERE NOT is_corrupt
)
SELECT column_name, checks, checks - passing AS violations,
    if(checks = 0, 0, passing / checks) AS accuracy, accuracy >= 0.95 AS is_accurate
FROM counted
