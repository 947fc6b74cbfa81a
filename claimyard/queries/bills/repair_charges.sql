-- uses: staged_documents
SELECT id, CASE verdict WHEN 'unusable' THEN 'unresolved' WHEN 'too_far' THEN 'rejected' ELSE 'fixed' END AS outcome,
       if(outcome = 'fixed', line_sum::VARCHAR, doc['total_charges']) AS total_charges,
       if(outcome = 'fixed', line_sum::VARCHAR, doc['balance']) AS balance,
       CASE outcome WHEN 'fixed' THEN hold_after_fix WHEN 'rejected' THEN 'N' ELSE doc['holding_flag'] END AS holding_flag,
       if(outcome = 'rejected', '', doc['holding_info']) AS holding_info,
       CASE outcome WHEN 'fixed' THEN 'N' WHEN 'rejected' THEN 'Y' ELSE doc['reject_flag'] END AS reject_flag,
       if(outcome = 'rejected', doc['holding_info'], doc['reject_info']) AS reject_info
FROM staged_documents
WHERE domestic AND charge_issue
