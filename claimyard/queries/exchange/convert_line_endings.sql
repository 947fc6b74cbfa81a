SELECT folder, file_name, count(*) AS line_count, sum(strlen(line) + 2)::BIGINT AS byte_count,
       sha256(string_agg(line || e'\r\n', '' ORDER BY line_no)) AS sha256
FROM file_lines
WHERE folder IN ('feed', 'dump', 'log')
GROUP BY folder, file_name
