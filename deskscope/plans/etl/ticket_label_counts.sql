WITH spellings AS (
    SELECT 'priority' AS field_name, priority AS raw_value, 'Medium' AS fallback FROM helpdesk_tickets
    UNION ALL SELECT 'status', status, 'Open' FROM helpdesk_tickets
    UNION ALL SELECT 'issue_type', issue_type, 'Other' FROM helpdesk_tickets
)
SELECT s.field_name, s.raw_value, coalesce(l.label, s.fallback) AS standard_value, count(*) AS tickets
FROM spellings s
LEFT JOIN {standard_labels} l ON l.field_name = s.field_name AND l.spelling = lower(s.raw_value)
GROUP BY ALL
