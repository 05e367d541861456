-- Presence, size, MD5 and manifest match of every delivered or expected landing file.
WITH d AS (
    SELECT path, octet_length(content) AS bytes, md5(content) AS md5 FROM feed_files
),
j AS (
    SELECT coalesce(d.path, c.path) AS path, d.path IS NOT NULL AS present, c.path IS NOT NULL AS listed,
           d.bytes / 1048576.0 AS size_mib, d.md5, c.expected_md5, c.expected_bytes, d.bytes
    FROM d FULL OUTER JOIN file_checksums c ON c.path = d.path
)
SELECT path, present, listed, size_mib, md5, expected_md5, expected_bytes,
       coalesce(present AND listed AND lower(md5) = lower(expected_md5) AND bytes = expected_bytes, false) AS matches
FROM j
