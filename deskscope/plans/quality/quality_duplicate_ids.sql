SELECT ticket_id,
    sum(copies)::BIGINT AS row_count,
    row_count - 1 AS duplicate_rows,
    count(*) AS versions,
    min(ticket_created_at) AS first_created_at
FROM (SELECT *, count(*) AS copies FROM helpdesk_tickets GROUP BY ALL)
GROUP BY ticket_id
HAVING sum(copies) > 1
