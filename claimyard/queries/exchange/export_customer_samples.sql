SELECT id, cust_id, (row_number() OVER (PARTITION BY cust_id ORDER BY id))::INTEGER AS sample_no, pat_acct, created_at,
       gross_charges
FROM raw_bills
WHERE queue = 'accepted' AND cust_id IS NOT NULL
QUALIFY sample_no <= 10
