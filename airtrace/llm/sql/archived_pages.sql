SELECT page_id, payload_bytes, payload_digest,
    IF(payload_bytes >= 100 AND row_number() OVER alike > 1, 'revisit', 'response') AS record_type,
    IF(record_type = 'revisit', first_value(page_id) OVER alike, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
)
WINDOW alike AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
