-- Each feed file's cleaned header.
SELECT file_name, min(line_no) AS header_line_no, count(*) - 1 AS data_lines,
       upper(translate(trim(arg_min(line, line_no), e' \t\n\x0b\f\r'), ' ''"', '')) AS header
FROM file_lines
WHERE folder = 'feed'
GROUP BY file_name
