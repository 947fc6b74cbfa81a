-- uses: feed_records, feed_compact_dates
SELECT file_name, line_no, cell['PATIENT_ACCOUNT_NUMBER'] AS patient_account,
       compact['STATEMENT_FROM'] AS statement_from, compact['STATEMENT_THROUGH'] AS statement_through,
       CASE WHEN cell IS NULL THEN 'malformed'
            WHEN line_no > min(line_no) OVER (PARTITION BY file_name, patient_account, statement_from, statement_through)
                THEN 'duplicate'
            WHEN cell['ATT_PRV_NM_ID_LAST_NAME'] = '' THEN 'no_physician'
            ELSE 'kept' END AS outcome
FROM feed_records LEFT JOIN feed_compact_dates USING (file_name, line_no)
