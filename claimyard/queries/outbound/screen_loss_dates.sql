-- uses: dump_documents
SELECT file_name, line_no, doc['cust_id'] AS cust_id, doc['pat_acct'] AS pat_acct, doc['vx_date_of_loss'] AS loss_date,
       coalesce(doc['LX01_service_date'], doc['LX001_service_date']) AS first_service_date,
       CASE loss_date <= first_service_date WHEN true THEN 'kept' WHEN false THEN 'violation' ELSE 'incomplete' END AS outcome
FROM dump_documents
WHERE doc IS NOT NULL
