SELECT hour(created_at)::INT AS hour_of_day, dayofweek(created_at)::INT AS day_of_week,
    issue_group_standardized AS issue_group,
    count(*) AS ticket_volume,
    avg(csat) AS avg_csat
FROM {warehouse_cleaned_tickets}
GROUP BY ALL
