WITH labels AS {standard_labels},
parsed AS (
    -- A text is a time only if formatting what it parses to gives the same text back.
    SELECT *, list_transform(
        [ticket_created_at, first_response_time, date_of_purchase, time_to_resolution],
        lambda written: CASE WHEN written IN (
            strftime(try_cast(written AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'),
            strftime(try_cast(written AS TIMESTAMP), '%Y-%m-%d')) THEN try_cast(written AS TIMESTAMP) END) AS times
    FROM {ingest_portal_export}
    WHERE NOT is_corrupt
),
measured AS (
    SELECT *, coalesce(times[1], times[2], times[3]) AS created,
        CASE WHEN times[2] IS NOT NULL
            THEN least(greatest(date_diff('second', created, times[2]) / 60, 1), 4320) END AS response,
        CASE WHEN times[4] IS NOT NULL AND created IS NOT NULL
            THEN least(greatest(date_diff('second', created, times[4]) / 60, 1), 10080) END AS resolution,
        CASE WHEN regexp_full_match(csat_score, '-?[0-9]+([.][0-9]+)?')
            THEN least(greatest(try_cast(csat_score AS DOUBLE), 1), 5) END AS csat
    FROM parsed
),
filled AS (
    SELECT file_id, line_no, ticket_id, created AS ticket_created_at, channel,
        coalesce(p.label, 'Medium') AS priority,
        coalesce(s.label, 'Open') AS status,
        coalesce(i.label, 'Other') AS issue_type,
        coalesce(response, median(response) OVER (), 30) AS first_response_time_min,
        coalesce(resolution, median(resolution) OVER (), 30) AS resolution_time_min,
        coalesce(csat, median(csat) OVER (), 3) AS csat_score
    FROM measured t
    LEFT JOIN labels p ON p.field_name = 'priority' AND p.spelling = lower(t.priority)
    LEFT JOIN labels s ON s.field_name = 'status' AND s.spelling = lower(t.status)
    LEFT JOIN labels i ON i.field_name = 'issue_type' AND i.spelling = lower(t.issue_type)
)
SELECT *,
    CASE WHEN csat_score <= 2 THEN 'Negative' WHEN csat_score <= 3 THEN 'Neutral' ELSE 'Positive' END AS csat_category,
    resolution_time_min > CASE priority
        WHEN 'Critical' THEN 720 WHEN 'High' THEN 1440 WHEN 'Medium' THEN 2880 ELSE 4320 END AS sla_breach
FROM filled
