WITH passing AS (
    SELECT {'channel': c, 'priority': p, 'issue_type': i} AS setting, t.*
    FROM {etl_clean_tickets} AS t,
        unnest(if(channel IS NULL, [NULL], [channel, NULL])) AS channels (c),
        unnest([priority, NULL]) AS priorities (p),
        unnest([issue_type, NULL]) AS issue_types (i)
),
ranged AS (
    SELECT *,
        min(resolution_time_min) OVER own AS resolution_lo, max(resolution_time_min) OVER own AS resolution_hi,
        min(first_response_time_min) OVER own AS response_lo, max(first_response_time_min) OVER own AS response_hi
    FROM passing WINDOW own AS (PARTITION BY setting)
),
panels AS (
    SELECT setting, count(*) AS total_tickets, resolution_lo, resolution_hi, response_lo, response_hi,
        list(if(resolution_hi = resolution_lo, 0,
            least(floor(50 * (resolution_time_min - resolution_lo) / (resolution_hi - resolution_lo)), 49))) AS solved,
        list(if(response_hi = response_lo, 0,
            least(floor(50 * (first_response_time_min - response_lo) / (response_hi - response_lo)), 49))) AS answered,
        list(ticket_id ORDER BY ticket_created_at DESC, ticket_id NULLS LAST)
            FILTER (ticket_created_at IS NOT NULL) AS newest
    FROM ranged GROUP BY ALL
)
SELECT setting.*, total_tickets,
    resolution_lo, resolution_hi, [len([x FOR x IN solved IF x = bin]) FOR bin IN range(50)] AS resolution_bins,
    response_lo, response_hi, [len([x FOR x IN answered IF x = bin]) FOR bin IN range(50)] AS response_bins,
    coalesce(newest[:50], []) AS recent_ticket_ids
FROM panels
