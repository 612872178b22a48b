-- One row per ticket and measure. An empty table gives each measure one row that isn't a ticket.
SELECT ticket_id, channel, is_ticket,
    unnest(['first_response_time_min', 'resolution_time_min', 'handling_time_min', 'wait_time_min', 'csat_score'])
        AS column_name,
    unnest([first_response_time_min, resolution_time_min, handling_time_min, wait_time_min, csat_score]) AS x
FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_ticket FROM helpdesk_tickets) ON true
