-- The keys flagged by the logs as they stand ('before') and with their ZIP requests answered ('after').
-- uses: resolve_billing_log
WITH logs AS (
    SELECT 'before' AS state, line FROM file_lines WHERE folder = 'log'
    UNION ALL
    SELECT 'after', line FROM file_lines
    WHERE folder = 'log' AND (NOT regexp_matches(line, '^I\d{7}.*\|') OR contains(line, 'to add zip'))
    UNION ALL
    SELECT 'after', change_line FROM resolve_billing_log WHERE kind = 'zip'
)
SELECT state, regexp_extract(line, '\d{7}') AS flagged_key,
       CASE WHEN regexp_matches(line, '^I\d{7}\|') AND NOT regexp_matches(line, 'to change|to add') THEN 'no found insured zip'
            WHEN regexp_matches(line, '^\d{7}[[:space:]]:[[:space:]]no[[:space:]]dx_code_desc') THEN 'no dx_code_desc (full)'
            WHEN regexp_matches(line, '^\d{7}:[[:space:]][\pL0-9_]') THEN 'other issues' END AS reason
FROM logs
WHERE reason IS NOT NULL
