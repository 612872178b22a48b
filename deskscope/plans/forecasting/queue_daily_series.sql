WITH observed AS (
    SELECT queue_name, ticket_created_at::DATE AS series_date, count(*) AS volume, avg(csat_score) AS rating
    FROM helpdesk_tickets
    WHERE queue_name IS NOT NULL AND ticket_created_at IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT queue_name, unnest(generate_series(min(series_date), max(series_date), INTERVAL 1 DAY))::DATE AS series_date
    FROM observed
    GROUP BY queue_name
)
SELECT queue_name, series_date, (row_number() OVER so_far - 1)::INT AS day_index,
    last_value(volume IGNORE NULLS) OVER so_far AS tickets,
    coalesce(last_value(rating IGNORE NULLS) OVER so_far, last_value(rating IGNORE NULLS) OVER to_come) AS avg_csat,
    volume IS NULL AS is_filled
FROM calendar LEFT JOIN observed USING (queue_name, series_date)
WINDOW so_far AS (PARTITION BY queue_name ORDER BY series_date),
    to_come AS (PARTITION BY queue_name ORDER BY series_date DESC)
