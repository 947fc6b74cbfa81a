-- uses: actionable_responses
SELECT * FROM actionable_responses QUALIFY created_at = max(created_at) OVER (PARTITION BY cust_id, pat_acct, insurance_name)
