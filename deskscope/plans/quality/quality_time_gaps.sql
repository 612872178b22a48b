WITH silences AS (
    SELECT lag(gap_end) OVER (ORDER BY gap_end) AS gap_start, gap_end
    FROM (SELECT DISTINCT ticket_created_at AS gap_end FROM helpdesk_tickets WHERE ticket_created_at IS NOT NULL)
)
SELECT expected_freq, row_number() OVER (PARTITION BY expected_freq ORDER BY gap_start) AS gap_no,
    gap_start, gap_end, gap_hours
FROM (
    SELECT *, date_diff('microsecond', gap_start, gap_end) / 3.6e9 AS gap_hours,
        unnest(['H', 'D', 'W']) AS expected_freq, unnest([1, 24, 168]) AS interval_hours
    FROM silences
)
WHERE gap_hours > 1.5 * interval_hours
