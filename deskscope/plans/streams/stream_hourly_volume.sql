SELECT date_trunc('hour', created_at) AS hour_start, issue_group_standardized AS issue_group,
    count(*) AS ticket_volume, count(csat) AS rated_tickets, avg(csat) AS avg_csat
FROM {cleaned_landed_tickets}
GROUP BY hour_start, issue_group_standardized
