-- The records of the accepted files, as maps of raw and of stripped text by column; both are null if malformed.
-- uses: feed_headers, check_feed_headers, detect_feed_delimiters
WITH files AS (
    SELECT file_name, header_line_no, delimiter, string_split(header, delimiter) AS names,
           replace('("(?:[^"]|"")*"|[^"D][^D]*|)D', 'D', regexp_escape(delimiter)) AS field
    FROM feed_headers JOIN check_feed_headers USING (file_name) JOIN detect_feed_delimiters USING (file_name)
    WHERE verdict = 'accepted'
), split AS (
    SELECT file_name, line_no, names,
           CASE WHEN regexp_full_match(line || delimiter, '(?:' || field || ')*') THEN
               [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(line || delimiter, field, 1)]
           END AS fields
    FROM file_lines JOIN files USING (file_name)
    WHERE line_no > header_line_no
)
SELECT file_name, line_no,
       CASE WHEN len(fields) = len(names) THEN map(names, fields) END AS raw,
       CASE WHEN len(fields) = len(names) THEN map(names, [trim(f, e' \t\n\x0b\f\r') FOR f IN fields]) END AS cell
FROM split
