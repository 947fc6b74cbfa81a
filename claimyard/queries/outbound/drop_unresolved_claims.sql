-- uses: dump_documents, open_log_issues
SELECT file_name, line_no, doc['vx_pm_sk'] AS vx_pm_sk, doc['cust_id'] AS cust_id, doc['pat_acct'] AS pat_acct
FROM dump_documents
WHERE vx_pm_sk IS NOT NULL AND vx_pm_sk NOT IN (SELECT flagged_key FROM open_log_issues WHERE state = 'before')
