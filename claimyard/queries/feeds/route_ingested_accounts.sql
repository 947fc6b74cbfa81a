-- uses: ingest_claim_feed
SELECT file_name, line_no, document['patient_account'] AS pat_acct, document['statement_period'] AS statement_period,
       count(id) AS known_bills,
       CASE WHEN document['patient_account'] = '' THEN 'no_account'
            WHEN bool_or(queue = 'accepted') THEN 'accepted'
            WHEN bool_or(queue = 'rejected') THEN 'rejected'
            WHEN bool_or(queue = 'pending') THEN 'pending'
            ELSE 'new' END AS route
FROM ingest_claim_feed
LEFT JOIN (FROM raw_bills WHERE cust_id = 1001 AND pat_acct <> '') AS bills ON bills.pat_acct = document['patient_account']
GROUP BY 1, 2, 3, 4
