SELECT file_id, line_no, row_position,
    coalesce(created, TIMESTAMP '2024-01-01' + to_hours(row_position)) AS ticket_created_at,
    created IS NULL AS is_filled
FROM (
    SELECT file_id, line_no, ticket_created_at AS created,
        row_number() OVER (ORDER BY file_id, line_no) - 1 AS row_position
    FROM {etl_portal_tickets}
)
