WITH hashed AS (
    SELECT page_id, coalesce(strlen(html), 0) AS payload_bytes, sha1(coalesce(html, '')) AS hex_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
       -- Five hexadecimal digits make four base32 digits.
       array_to_string(list_transform(range(32), lambda place: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           1 + ((('0x' || substr(hex_digest, 1 + place // 4 * 5, 5))::BIGINT >> (15 - place % 4 * 5)) & 31), 1
       )), '') AS payload_digest,
       CASE WHEN page_id IS DISTINCT FROM original THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id IS DISTINCT FROM original THEN original END AS refers_to
FROM hashed
