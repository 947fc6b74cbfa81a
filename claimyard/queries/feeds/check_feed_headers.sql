-- uses: feed_headers
SELECT file_name, length(header)::INTEGER AS header_length, contains(header, 'PATIENT_FIRST-NAME') AS has_marker,
       sha256(header) AS sha256,
       CASE WHEN length(header)::VARCHAR NOT IN (SELECT value FROM lookup_lists WHERE list_name = 'feed_header')
                THEN 'bad_length'
            WHEN NOT has_marker THEN 'no_marker'
            WHEN sha256(header) NOT IN (SELECT term FROM lookup_lists WHERE list_name = 'feed_header') THEN 'bad_digest'
            ELSE 'accepted' END AS verdict,
       data_lines
FROM feed_headers
