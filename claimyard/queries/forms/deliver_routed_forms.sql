-- uses: verify_tax_forms
SELECT file_name, status AS folder, string_agg(line || chr(10), '' ORDER BY line_no) AS text
FROM verify_tax_forms JOIN file_lines USING (file_name)
WHERE status <> 'unverified'
GROUP BY file_name, status
