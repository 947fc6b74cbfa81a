-- uses: kept_feed_records
WITH claims AS (
    SELECT *, coalesce(nullif(statement_through, ''), statement_from) AS last_day,
           regexp_replace(cell['DISHARGE_HOUR'], '[^0-9]', '', 'g') AS clock
    FROM kept_feed_records
)
SELECT file_name, line_no, compact['ACCIDENT_DATE'] AS accident_date, compact['ADMISSION_DATE'] AS admission_date,
       compact['PATIENT_BIRTH_DATE'] AS patient_dob, statement_from, last_day AS statement_through,
       statement_from || '-' || last_day AS statement_period,
       CASE length(clock) WHEN 4 THEN clock WHEN 6 THEN clock[1:4] WHEN 14 THEN clock[9:12]
                          ELSE cell['DISHARGE_HOUR'] END AS discharge_hour_minute,
       admission_date || cell['ADMISSION_HOUR'] || '00' AS admission_date_time
FROM claims
