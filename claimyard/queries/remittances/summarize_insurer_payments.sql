SELECT cust_id, pat_acct, insurance_name, count(*) AS postings, sum(trans_amt)::DECIMAL(18, 2) AS paid,
       max(trans_date) AS last_paid_on
FROM payments
WHERE NOT duplicate_payment
GROUP BY ALL
