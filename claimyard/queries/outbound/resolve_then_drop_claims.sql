-- uses: dump_documents, open_log_issues
SELECT file_name, line_no, doc['vx_pm_sk'] AS vx_pm_sk,
       CASE WHEN doc['vx_pm_sk'] IN (SELECT flagged_key FROM open_log_issues WHERE state = 'after') THEN 'removed'
            WHEN doc['vx_pm_sk'] IN (SELECT flagged_key FROM open_log_issues) THEN 'rescued'
            ELSE 'kept' END AS outcome
FROM dump_documents
WHERE vx_pm_sk IS NOT NULL
