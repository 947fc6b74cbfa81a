-- uses: bill_documents, repair_pending_bills
WITH original AS (
    SELECT id, doc['facility'] AS facility, doc['patient_city'] AS patient_city, doc['patient_state'] AS patient_state,
           doc['patient_zip'] AS patient_zip, doc['total_charges'] AS total_charges, doc['balance'] AS balance,
           doc['holding_flag'] AS holding_flag, doc['holding_info'] AS holding_info, doc['reject_flag'] AS reject_flag,
           doc['reject_info'] AS reject_info
    FROM bill_documents
), differing AS (
    SELECT * EXCLUDE (cust_id, cust_name, pat_acct) FROM repair_pending_bills EXCEPT FROM original
), merged AS (
    SELECT true AS changed, * FROM differing
    UNION ALL
    SELECT false, * FROM original ANTI JOIN differing USING (id)
)
SELECT id, queue, merged.* EXCLUDE (id) FROM raw_bills JOIN merged USING (id)
