-- uses: staged_documents, choose_facility_names
SELECT id, if(new_name IS NULL, 'unresolved', 'fixed') AS outcome, doc['facility'] AS old_facility,
       coalesce(new_name, doc['facility']) AS facility, new_npi AS reported_npi,
       if(new_name IS NULL, doc['holding_flag'], hold_after_fix) AS holding_flag,
       if(new_name IS NULL, doc['reject_flag'], 'N') AS reject_flag
FROM staged_documents
LEFT JOIN choose_facility_names ON facility = doc['facility'] AND facility_npi IS NOT DISTINCT FROM doc['facility_npi']
WHERE domestic AND facility_issue
