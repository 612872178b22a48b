SELECT *,
    row_number() OVER (PARTITION BY profile ORDER BY total_tickets DESC, slot) = 1 AS is_peak,
    row_number() OVER (PARTITION BY profile ORDER BY avg_csat, slot) = 1 AS is_lowest_csat
FROM (
    SELECT profile, slot, if(profile = 'weekday', dayname(ticket_created_at), NULL) AS day_name,
        count(ticket_id) AS total_tickets,
        avg(csat_score) AS avg_csat,
        avg(resolution_time_min) AS avg_resolution_min,
        avg(first_response_time_min) AS avg_first_response_min
    FROM (
        SELECT *, unnest(['weekday', 'hour']) AS profile, unnest([created_dayofweek, created_hour]) AS slot
        FROM {etl_clean_tickets}
    )
    WHERE ticket_created_at IS NOT NULL
    GROUP BY ALL
)
