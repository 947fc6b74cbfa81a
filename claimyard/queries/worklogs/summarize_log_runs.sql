-- uses: resolve_billing_log
SELECT file_name,
       count(*) FILTER (kind = 'name' AND NOT starts_with(proposal, '[')) AS names_changed,
       count(*) FILTER (kind = 'name' AND starts_with(proposal, '[')) AS names_remaining,
       count(*) FILTER (kind = 'zip' AND proposal IS NOT NULL) AS zips_changed,
       count(*) FILTER (kind = 'zip' AND proposal IS NULL) AS zips_remaining,
       count(kind) > 0 AS released
FROM (SELECT DISTINCT file_name FROM file_lines WHERE folder = 'log') LEFT JOIN resolve_billing_log USING (file_name)
GROUP BY file_name
