-- uses: name_requests, short_company_names, zip_requests, address_matches
SELECT file_name, line_no, 'name' AS kind, request[1:7] AS pm_sk, short_name AS proposal,
       request || ' (changed to ' || short_name || ')' AS change_line
FROM name_requests JOIN short_company_names USING (name)
UNION ALL
SELECT file_name, line_no, 'zip', request_key[2:8], zip5,
       request_key || '|' || address || ' ' || coalesce('(to add zip ' || zip5 || ')', '')
FROM zip_requests LEFT JOIN address_matches ON origin = 'log ' || file_name AND origin_key = line_no
