-- uses: ingest_claim_feed
SELECT document['patient_account'] AS patient_account, document['statement_from'] AS statement_from,
       document['statement_through'] AS statement_through, file_name, line_no,
       document['total_charges'] AS total_charges, document['payment'] AS payment,
       document['principal_diagnosis'] AS principal_diagnosis, count(*) OVER claim AS versions
FROM ingest_claim_feed
WINDOW claim AS (PARTITION BY patient_account, statement_from, statement_through)
QUALIFY row_number() OVER (claim ORDER BY file_name DESC, line_no) = 1
