-- The record that each page becomes when equal payloads of 100 bytes or more are stored once.
WITH payloads AS (
    SELECT page_id, coalesce(url, 'about:blank') AS url,
        strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), records AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
    regexp_replace(md5(concat_ws(chr(10), payload_digest, url, page_id)),
        '(.{8})(.{4}).(.{3}).(.{3})(.+)', '<urn:uuid:\1-\2-3\3-8\4-\5>') AS record_id,
    url, if(refers_to IS NULL, greatest(ceil(payload_bytes / 65536), 1), 1)::BIGINT AS n_chunks,
    true AS intact
FROM records
