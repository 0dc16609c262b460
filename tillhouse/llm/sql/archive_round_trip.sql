-- Five hex digits of the SHA-1 are four characters of base32.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(hex, place // 4 * 5 + 1, 5))::INT >> (15 - place % 4 * 5)) & 31)
           ]
           FOR place IN range(32)
       ], '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to,
       NULL::VARCHAR AS error
FROM payloads
