WITH lines AS (
    SELECT source, trim(unnest(string_split(text, chr(10))), ' ' || chr(9) || chr(13)) AS line FROM documents
), boilerplate AS (
    SELECT coalesce(list(line), []) AS widespread
    FROM (SELECT line FROM (SELECT DISTINCT * FROM lines) WHERE line <> '' GROUP BY line HAVING count(*) >= 10)
), cleaned AS (
    SELECT doc_id, text, string_split(text, chr(10)) AS every_line,
           [line FOR line IN every_line IF NOT list_contains(widespread, trim(line, ' ' || chr(9) || chr(13)))] AS kept
    FROM documents, boilerplate
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(array_to_string(kept, chr(10)), '') END AS text,
       coalesce(len(every_line) - len(kept), 0)::INTEGER AS lines_removed
FROM cleaned
