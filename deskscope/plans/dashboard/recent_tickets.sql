SELECT list_name,
    row_number() OVER (
        PARTITION BY list_name
        ORDER BY ticket_created_at DESC, ticket_id, issue_type, priority, status, csat_score,
            resolution_time_min, agent_name
    )::INT AS list_place,
    ticket_id, ticket_created_at, issue_type, priority, status, csat_score, resolution_time_min, agent_name
FROM (SELECT *, unnest(['all', 'sla_breach']) AS list_name FROM {etl_clean_tickets})
WHERE ticket_created_at IS NOT NULL AND (list_name = 'all' OR sla_breach)
QUALIFY list_place <= 50
