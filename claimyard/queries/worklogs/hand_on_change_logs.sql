-- uses: resolve_billing_log, summarize_log_runs
WITH asked AS (
    SELECT file_name, line_no,
           min(line_no) OVER (PARTITION BY file_name, trim(split_part(line, '|', 1), e' \t\n\x0b\f\r')) AS first_line
    FROM file_lines
    WHERE folder = 'log' AND regexp_matches(line, '^I\d{7}.*\|') AND NOT contains(line, 'to add zip')
), lines AS (
    SELECT file_name, if(kind = 'name', 1, 2) AS section, coalesce(first_line, line_no) AS place, change_line AS line
    FROM resolve_billing_log LEFT JOIN asked USING (file_name, line_no)
    UNION ALL
    SELECT file_name, 3, unnest([1, 2, 3]),
           unnest(['', format('name changed {}, name remaining {}', names_changed, names_remaining),
                   format('zip changed {}, zip remaining {}', zips_changed, zips_remaining)])
    FROM summarize_log_runs
    WHERE released
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY section, place) AS line_no, line FROM lines
