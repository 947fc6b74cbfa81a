SELECT cust_id, pat_acct, insurance_name, claim_num, pm_sk, charges, code, note, created_at
FROM claim_responses
WHERE response_from IS DISTINCT FROM 'OUTBOUND_CALL'
  AND EXISTS (FROM lookup_lists
              WHERE term = code AND (list_name = 'response_equals' AND note = value
                                     OR list_name = 'response_contains' AND contains(lower(note), lower(value))))
