-- uses: record_documents, correction_forms
WITH notes AS (
    SELECT file_name, line_no, trim(line, e' \t\n\x0b\f\r') AS text FROM file_lines WHERE folder = 'log'
), patches AS (
    SELECT regexp_extract(text, '\d{7}')::BIGINT AS pm_sk, field,
           last(regexp_extract(text, pattern, 1) ORDER BY file_name, line_no) AS value
    FROM notes, correction_forms
    WHERE regexp_matches(text, pattern)
    GROUP BY 1, 2
), applied AS (
    SELECT pm_sk, map_from_entries(list((field, value))) AS patch, count(*) AS fields
    FROM patches JOIN record_documents USING (pm_sk)
    WHERE status IN ('PB', 'W') AND doc IS NOT NULL
    GROUP BY pm_sk
)
SELECT pm_sk, coalesce(patch['employer'], doc['employer']) AS employer,
       coalesce(patch['patient_zip'], doc['patient_zip']) AS patient_zip, coalesce(fields, 0)::INTEGER AS fields_patched
FROM record_documents LEFT JOIN applied USING (pm_sk)
