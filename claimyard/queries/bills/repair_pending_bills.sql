-- uses: staged_documents, repair_facility_names, repair_city_state, repair_charges
SELECT id, cust_id, cust_name, pat_acct, coalesce(f.facility, doc['facility']) AS facility,
       coalesce(p.patient_city, doc['patient_city']) AS patient_city,
       coalesce(p.patient_state, doc['patient_state']) AS patient_state, left(doc['patient_zip'], 5) AS patient_zip,
       coalesce(c.total_charges, doc['total_charges']) AS total_charges, coalesce(c.balance, doc['balance']) AS balance,
       coalesce(c.holding_flag, p.holding_flag, f.holding_flag, doc['holding_flag']) AS holding_flag,
       coalesce(c.holding_info, doc['holding_info']) AS holding_info,
       coalesce(c.reject_flag, p.reject_flag, f.reject_flag, doc['reject_flag']) AS reject_flag,
       coalesce(c.reject_info, doc['reject_info']) AS reject_info
FROM staged_documents
LEFT JOIN (FROM repair_facility_names WHERE outcome <> 'unresolved') AS f USING (id)
LEFT JOIN (FROM repair_city_state WHERE outcome <> 'unresolved') AS p USING (id)
LEFT JOIN (FROM repair_charges WHERE outcome <> 'unresolved') AS c USING (id)
WHERE domestic
