-- uses: ingest_claim_feed
SELECT file_name, line_no, document['patient_account'] AS patient_account, document['patient_lastname'] AS patient_lastname,
       document['statement_period'] AS statement_period, document['total_charges'] AS total_charges,
       document['payment'] AS payment, document['other_diagnoses'] AS other_diagnoses
FROM ingest_claim_feed
