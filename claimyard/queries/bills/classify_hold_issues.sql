-- uses: bill_documents
SELECT id, len([p FOR p IN string_split(info, ';') IF regexp_matches(p, '[^[:space:]]')])::INTEGER AS issue_count,
       regexp_matches(info, 'city name|state') AS city_issue,
       contains(info, '<>') AND contains(info, 'sum of charges') AS charge_issue,
       contains(info, 'facility name') AS facility_issue, contains(info, 'bad city name') AS bad_city_issue,
       if(issue_count = 1, 'N', 'Y') AS hold_after_fix
FROM (SELECT id, coalesce(doc['holding_info'], '') AS info FROM bill_documents WHERE queue = 'pending')
