-- uses: record_documents, correction_forms
WITH corrections AS (
    SELECT file_name, line_no, regexp_extract(text, '\d{7}')::BIGINT AS pm_sk, field,
           regexp_extract(text, pattern, 1) AS new_value
    FROM (SELECT *, trim(line, e' \t\n\x0b\f\r') AS text FROM file_lines WHERE folder = 'log'), correction_forms
    WHERE regexp_matches(text, pattern)
)
SELECT corrections.*, status,
       CASE WHEN origin IS NULL THEN 'no_record' WHEN coalesce(status, '') NOT IN ('PB', 'W') THEN 'not_open'
            WHEN doc IS NULL THEN 'unreadable' END AS reason
FROM corrections LEFT JOIN record_documents USING (pm_sk)
WHERE reason IS NOT NULL
