-- uses: map_feed_records
SELECT field_name, fields[field_name] AS raw_value,
       regexp_replace(split_part(fields[field_name], ' ', 1), '[^0-9]', '', 'g') AS digits, count(*) AS records
FROM map_feed_records,
     unnest(['accident_date', 'admission_date', 'patient_dob', 'statement_from', 'statement_through']) AS names(field_name)
GROUP BY ALL
