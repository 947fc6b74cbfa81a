-- uses: dump_documents, open_log_issues
WITH issues AS (
    FROM open_log_issues WHERE state = 'before'
), removed AS (
    SELECT reason, count(DISTINCT (file_name, line_no)) AS claims
    FROM issues JOIN dump_documents ON flagged_key = doc['vx_pm_sk']
    GROUP BY reason
)
SELECT reason, count(*) AS log_lines, count(DISTINCT flagged_key) AS flagged_keys, coalesce(max(claims), 0) AS removed_claims
FROM issues LEFT JOIN removed USING (reason)
GROUP BY reason
