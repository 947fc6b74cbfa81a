-- uses: staged_documents
SELECT id, created_at::DATE AS created_date, doc['claim_type'] AS inst_prof, cust_id, pat_acct,
       coalesce(gross_charges, round(stated))::DECIMAL(18, 2) AS total_charges, reason,
       doc['billing_provider_taxid'] AS billing_provider_taxid,
       concat(doc['patient_addr1'], ', ', doc['patient_addr2'], ', ', doc['patient_city'], ', ', doc['patient_state'], ' ',
              doc['patient_zip']) AS patient_addr,
       doc['facility'] AS facility, doc['facility_npi'] AS facility_npi,
       concat(doc['facility_addr1'], ', ', doc['facility_addr2'], ', ', doc['facility_city'], ', ', doc['facility_state'], ' ',
              doc['facility_zip']) AS facility_addr,
       doc['holding_flag'] AS holding_flag, doc['reject_flag'] AS reject_flag,
       (DATE '2024-06-30' - created_date)::INTEGER AS aging
FROM staged_documents
WHERE domestic
