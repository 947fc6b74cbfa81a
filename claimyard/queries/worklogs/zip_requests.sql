-- The last log line per file and key that asks for a ZIP.
SELECT file_name, trim(split_part(line, '|', 1), e' \t\n\x0b\f\r') AS request_key, line_no,
       trim(split_part(line, '|', 2), e' \t\n\x0b\f\r') AS address
FROM file_lines
WHERE folder = 'log' AND regexp_matches(line, '^I\d{7}.*\|') AND NOT contains(line, 'to add zip')
QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, request_key)
