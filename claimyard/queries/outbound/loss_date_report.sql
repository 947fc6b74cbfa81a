-- uses: dump_documents, screen_loss_dates
WITH claims AS (
    SELECT file_name, line_no, outcome, count(*) OVER (PARTITION BY file_name) AS file_claims,
           concat(cust_id, '|', pat_acct, '|vx dol ', loss_date, ' -> ', first_service_date, ' LX01 dos|',
                  'cust dos ' || doc['service_date']) AS report_line
    FROM screen_loss_dates JOIN dump_documents USING (file_name, line_no)
)
SELECT file_name, line_no, row_number() OVER (PARTITION BY file_name ORDER BY report_line, line_no) AS report_no,
       report_line, file_claims
FROM claims
WHERE outcome = 'violation'
