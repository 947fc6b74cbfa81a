-- The log lines that ask for a shorter company name.
SELECT file_name, line_no, trim(line, e' \t\n\x0b\f\r') AS request, split_part(request, ' | ', 2) AS name
FROM file_lines
WHERE folder = 'log' AND regexp_matches(line, '^\d{7}[[:space:]]\|[[:space:]]') AND length(line) >= 39
  AND NOT contains(line, 'changed to')
