SELECT cust_id, pat_acct, round(max(charges))::DECIMAL(18, 0) AS charges, round(sum(trans_amt))::DECIMAL(18, 0) AS tot_trans_amt,
       min(trans_date) AS earliest_cust_trans, max(trans_date) AS latest_cust_trans,
       string_agg(concat(insurance_name, ' -- ', printf('$%8s', format('{:,}', round(trans_amt)::BIGINT))), ';  '
                  ORDER BY trans_date NULLS LAST, trans_id) AS trans_carrier
FROM payments
WHERE NOT duplicate_payment
GROUP BY cust_id, pat_acct
