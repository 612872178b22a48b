WITH split AS (
    SELECT file_id, line_no,
        CASE WHEN regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^,"\r\n]*),)+')
        THEN list_transform(
            regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,"\r\n]*),', 1),
            lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field))
        END AS fields
    FROM portal_export
),
headers AS (
    SELECT file_id,
        list_transform(fields, lambda heading: CASE translate(lower(heading), ' -', '__')
            WHEN 'ticket_priority' THEN 'priority'
            WHEN 'ticket_status' THEN 'status'
            WHEN 'ticket_type' THEN 'issue_type'
            WHEN 'ticket_subject' THEN 'sub_issue'
            WHEN 'ticket_channel' THEN 'channel'
            WHEN 'ticket_description' THEN 'ticket_text'
            WHEN 'customer_satisfaction_rating' THEN 'csat_score'
            ELSE translate(lower(heading), ' -', '__') END) AS headings
    FROM split
    WHERE line_no = 0
),
records AS (
    SELECT file_id, line_no, headings, CASE WHEN len(fields) = len(headings) THEN fields END AS fields
    FROM split LEFT JOIN headers USING (file_id)
    WHERE line_no <> 0
)
SELECT file_id, line_no, fields IS NULL AS is_corrupt,
    nullif(fields[list_position(headings, 'ticket_id')], '') AS ticket_id,
    nullif(fields[list_position(headings, 'ticket_created_at')], '') AS ticket_created_at,
    nullif(fields[list_position(headings, 'customer_email')], '') AS customer_email,
    nullif(fields[list_position(headings, 'date_of_purchase')], '') AS date_of_purchase,
    nullif(fields[list_position(headings, 'issue_type')], '') AS issue_type,
    nullif(fields[list_position(headings, 'sub_issue')], '') AS sub_issue,
    nullif(fields[list_position(headings, 'ticket_text')], '') AS ticket_text,
    nullif(fields[list_position(headings, 'status')], '') AS status,
    nullif(fields[list_position(headings, 'priority')], '') AS priority,
    nullif(fields[list_position(headings, 'channel')], '') AS channel,
    nullif(fields[list_position(headings, 'first_response_time')], '') AS first_response_time,
    nullif(fields[list_position(headings, 'time_to_resolution')], '') AS time_to_resolution,
    nullif(fields[list_position(headings, 'csat_score')], '') AS csat_score
FROM records
