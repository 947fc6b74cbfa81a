-- uses: zip_requests, address_matches
SELECT file_name, request_key, line_no, address, zip5,
       request_key || '|' || address || ' ' || coalesce('(to add zip ' || zip5 || ')', '') AS change_line
FROM zip_requests
LEFT JOIN (FROM address_matches WHERE match_try = 2) ON origin = 'log ' || file_name AND origin_key = line_no
