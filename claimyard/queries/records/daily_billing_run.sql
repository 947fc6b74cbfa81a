-- uses: record_documents, correction_forms, hand_on_change_logs, open_log_issues, backfill_diagnosis_descriptions
WITH answered AS (
    SELECT file_name, 1 AS part, line_no, line FROM file_lines WHERE folder = 'log'
    UNION ALL
    SELECT file_name, 2, line_no, line FROM hand_on_change_logs
), corrections AS (
    SELECT regexp_extract(text, '\d{7}')::BIGINT AS pm_sk, field,
           last(regexp_extract(text, pattern, 1) ORDER BY file_name, part, line_no) AS value
    FROM (SELECT *, trim(line, e' \t\n\x0b\f\r') AS text FROM answered), correction_forms
    WHERE regexp_matches(text, pattern) AND regexp_extract(text, pattern, 1) NOT LIKE '[%]'
    GROUP BY 1, 2
), applied AS (
    SELECT pm_sk, map_from_entries(list((field, value))) AS patch
    FROM corrections JOIN record_documents USING (pm_sk)
    WHERE status IN ('PB', 'W') AND doc IS NOT NULL
    GROUP BY pm_sk
)
SELECT pm_sk,
       CASE WHEN coalesce(status, '') NOT IN ('PB', 'W') THEN 'not_open' WHEN doc IS NULL THEN 'unreadable'
            WHEN pm_sk IN (SELECT flagged_key::BIGINT FROM open_log_issues WHERE state = 'after') THEN 'unresolved'
            WHEN backfill.outcome = 'unknown' THEN 'no_description' ELSE 'ready' END AS outcome,
       coalesce(patch['employer'], doc['employer']) AS employer,
       coalesce(patch['patient_zip'], doc['patient_zip']) AS patient_zip,
       coalesce(backfill.dx_code_desc, doc['dx_code_desc']) AS dx_code_desc
FROM record_documents LEFT JOIN applied USING (pm_sk) LEFT JOIN backfill_diagnosis_descriptions AS backfill USING (pm_sk)
