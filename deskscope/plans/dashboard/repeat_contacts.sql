SELECT *, (hours_since_previous <= 168) IS TRUE AS is_repeat
FROM (
    SELECT *, lag(ticket_id) OVER in_order AS previous_ticket_id,
        date_diff('microsecond', lag(ticket_created_at) OVER in_order, ticket_created_at) / 3.6e9
            AS hours_since_previous
    FROM (SELECT DISTINCT customer_id, ticket_created_at, ticket_id FROM helpdesk_tickets)
    WHERE customer_id IS NOT NULL AND ticket_created_at IS NOT NULL AND ticket_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY ticket_created_at, ticket_id)
)
