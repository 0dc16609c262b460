SELECT file_id, file_name, strlen(content) AS size_bytes, sha256(content) AS actual_sha256,
       CASE WHEN content IS NULL THEN 'MISSING'
            WHEN listed_sha256 IS NULL THEN 'UNLISTED'
            WHEN lower(listed_sha256) = sha256(content) THEN 'OK'
            ELSE 'MISMATCH' END AS status
FROM source_files
