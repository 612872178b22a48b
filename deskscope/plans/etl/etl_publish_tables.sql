SELECT 'tickets_cleaned' AS table_name,
    count(*) AS row_count,
    count(ticket_id) AS tickets,
    min(ticket_created_at) AS first_created_at,
    max(ticket_created_at) AS last_created_at,
    avg(csat_score) AS avg_csat,
    avg(resolution_time_min) AS avg_resolution_min,
    100 * avg(sla_breach::INT) AS sla_breach_rate
FROM {etl_clean_tickets}
UNION ALL BY NAME
SELECT table_name, row_count, coalesce(tickets, 0)::BIGINT AS tickets
FROM (
    SELECT 'daily_metrics', count(*), sum(total_tickets) FROM {mart_daily_metrics}
    UNION ALL SELECT 'issue_type_metrics', count(*), sum(total_tickets) FROM {mart_issue_types}
    UNION ALL SELECT 'agent_performance', count(*), sum(tickets_handled) FROM {mart_agents}
    UNION ALL SELECT 'priority_metrics', count(*), sum(total_tickets) FROM {mart_priorities}
    UNION ALL SELECT 'channel_metrics', count(*), sum(total_tickets) FROM {mart_channels}
) AS marts (table_name, row_count, tickets)
