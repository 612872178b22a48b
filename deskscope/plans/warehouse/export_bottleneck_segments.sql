SELECT row_number() OVER (ORDER BY ticket_volume DESC, issue_group, channel, priority)::INT AS volume_rank, *
FROM (
    SELECT issue_group_standardized AS issue_group, channel, priority_standardized AS priority,
        count(*) AS ticket_volume,
        trunc(quantile_cont(resolution_minutes, 0.75))::BIGINT AS p75_resolution_minutes,
        avg((csat <= 2)::INT) AS low_csat_rate
    FROM {warehouse_cleaned_tickets}
    GROUP BY ALL
)
QUALIFY volume_rank <= 20
