-- uses: staged_documents, address_matches
SELECT id,
       CASE WHEN doc['patient_city'] = 'DPO' AND doc['patient_state'] = 'AE' THEN 'allowed'
            WHEN match_try IS NULL THEN 'unresolved' ELSE 'fixed' END AS outcome,
       if(outcome = 'fixed', city, doc['patient_city']) AS patient_city,
       if(outcome = 'fixed', state, doc['patient_state']) AS patient_state,
       if(outcome = 'unresolved', doc['holding_flag'], hold_after_fix) AS holding_flag,
       if(outcome = 'unresolved', doc['reject_flag'], 'N') AS reject_flag
FROM staged_documents LEFT JOIN address_matches USING (origin, origin_key)
WHERE domestic AND city_issue
