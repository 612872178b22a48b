SELECT 'cleaned_tickets' AS object_name, 1 AS step_no, count(*) AS row_count, count(*) AS tickets
FROM {warehouse_cleaned_tickets}
UNION ALL SELECT 'issue_taxonomy', 2, 8, NULL
UNION ALL SELECT 'standardized_tickets', 2, count(*), count(*) FROM {warehouse_standardized_tickets}
UNION ALL SELECT object_name, step_no, row_count, coalesce(tickets, 0)::BIGINT FROM (
    SELECT 'daily_ticket_metrics', 3, count(*), sum(ticket_volume) FROM {daily_segment_metrics}
    UNION ALL SELECT 'daily_overall_metrics', 3, count(*), sum(total_tickets) FROM {daily_overall_metrics}
    UNION ALL SELECT 'view_agent_performance', 4, count(*), sum(total_tickets) FROM {view_agent_performance}
    UNION ALL SELECT 'view_daily_metrics', 4, count(*), sum(total_tickets) FROM {view_daily_metrics}
    UNION ALL SELECT 'view_issue_performance', 4, count(*), sum(ticket_volume) FROM {view_issue_performance}
    UNION ALL SELECT 'view_hourly_patterns', 4, count(*), sum(ticket_volume) FROM {view_hourly_patterns}
    UNION ALL SELECT 'executive_kpis', 5, count(*), sum(total_tickets) FROM {export_executive_kpis}
    UNION ALL SELECT 'bottleneck_segments', 5, count(*), sum(ticket_volume) FROM {export_bottleneck_segments}
) AS summed (object_name, step_no, row_count, tickets)
