-- uses: feed_records, feed_compact_dates, dedupe_feed_records
WITH numbered AS (
    SELECT file_name, line_no, first(line_no) OVER claim AS claim_line_no, row_number() OVER claim AS n
    FROM dedupe_feed_records
    WINDOW claim AS (PARTITION BY file_name, patient_account, statement_from, statement_through ORDER BY line_no)
    QUALIFY first(outcome) OVER claim = 'kept'
)
SELECT file_name, claim_line_no AS line_no, n AS line_number,
       map_from_entries(list((printf('LX%03d_%s', n, value),
                              coalesce(if(value = 'service_date', compact[term], raw[term]), '')))) AS service_fields
FROM numbered JOIN feed_records USING (file_name, line_no) JOIN feed_compact_dates USING (file_name, line_no), lookup_lists
WHERE list_name = 'service_field'
GROUP BY file_name, claim_line_no, n
