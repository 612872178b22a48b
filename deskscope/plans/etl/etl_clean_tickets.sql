WITH labels AS {standard_labels},
clipped AS (
    SELECT * REPLACE (CASE WHEN csat_score < 1 THEN 1 WHEN csat_score > 5 THEN 5 ELSE csat_score END AS csat_score)
    FROM helpdesk_tickets
),
fills AS (
    SELECT if(median(first_response_time_min) > 0, median(first_response_time_min), 30) AS response,
        if(median(resolution_time_min) > 0, median(resolution_time_min), 30) AS resolution,
        if(median(handling_time_min) > 0, median(handling_time_min), 30) AS handling,
        if(median(wait_time_min) > 0, median(wait_time_min), 30) AS waiting,
        coalesce(median(csat_score), 3) AS csat
    FROM clipped
),
filled AS (
    SELECT ticket_id, ticket_created_at, channel,
        coalesce(p.label, 'Medium') AS priority,
        coalesce(s.label, 'Open') AS status,
        coalesce(i.label, 'Other') AS issue_type,
        sub_issue, lang, queue_name, customer_id, agent_id,
        coalesce(agent_name, 'Agent_' || agent_id) AS agent_name,
        greatest(coalesce(first_response_time_min, (SELECT response FROM fills)), 1) AS first_response_time_min,
        greatest(coalesce(resolution_time_min, (SELECT resolution FROM fills)), 1) AS resolution_time_min,
        greatest(coalesce(handling_time_min, (SELECT handling FROM fills)), 1) AS handling_time_min,
        coalesce(wait_time_min, (SELECT waiting FROM fills)) AS wait_time_min,
        coalesce(csat_score, (SELECT csat FROM fills)) AS csat_score,
        coalesce(escalated::INT, 0) AS escalated,
        coalesce(reopened::INT, 0) AS reopened
    FROM clipped t
    LEFT JOIN labels p ON p.field_name = 'priority' AND p.spelling = lower(t.priority)
    LEFT JOIN labels s ON s.field_name = 'status' AND s.spelling = lower(t.status)
    LEFT JOIN labels i ON i.field_name = 'issue_type' AND i.spelling = lower(t.issue_type)
)
SELECT *,
    ticket_created_at::DATE AS created_date,
    hour(ticket_created_at)::INT AS created_hour,
    (isodow(ticket_created_at) - 1)::INT AS created_dayofweek,
    (isodow(ticket_created_at) >= 6)::INT AS is_weekend,
    (hour(ticket_created_at) BETWEEN 9 AND 17)::INT AS is_business_hours,
    CASE WHEN csat_score <= 2 THEN 'Negative' WHEN csat_score <= 3 THEN 'Neutral' ELSE 'Positive' END AS csat_category,
    resolution_time_min > CASE priority
        WHEN 'Critical' THEN 720 WHEN 'High' THEN 1440 WHEN 'Medium' THEN 2880 ELSE 4320 END AS sla_breach
FROM filled
