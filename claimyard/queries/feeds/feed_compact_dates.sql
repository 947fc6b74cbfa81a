-- For each well-formed record, a map of its date columns in compact form.
-- uses: feed_records
WITH cells AS (
    SELECT file_name, line_no, unnest(map_entries(cell), recursive := true) FROM feed_records
), days AS (
    SELECT *, split_part(value, ' ', 1) AS day FROM cells WHERE regexp_matches(key, 'DATE|STATEMENT')
)
SELECT file_name, line_no, map_from_entries(list((key,
           CASE WHEN NOT regexp_matches(value, '[0-9]') THEN ''
                WHEN regexp_matches(day, '^\d\d/\d\d/\d{4}')
                    THEN split_part(day, '/', 3) || split_part(day, '/', 1) || split_part(day, '/', 2)
                ELSE day END))) AS compact
FROM days
GROUP BY file_name, line_no
