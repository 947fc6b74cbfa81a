-- uses: response_action_list, summarize_account_payments
SELECT cust_id, pat_acct, claim_charge AS charges, x12_response,
       nullif(regexp_extract(user_note, '(?s)\((.*[^)])', 1), '') AS claim_adj_seg,
       TRY_CAST(left(regexp_extract(user_note, '# (\d+)', 1), 30) AS DECIMAL(30, 0)) AS remit_check_num,
       TRY_CAST(replace(regexp_extract(split_part(user_note, '$', 2), '^\d+(,\d{3})*(\.\d+)?'), ',', '') AS DECIMAL(18, 0))
           AS remit_payment,
       tot_trans_amt, if(remit_payment <= tot_trans_amt, 'Y', 'N') AS trans_meet_payment, response_date AS latest_response,
       latest_cust_trans, if(latest_cust_trans > response_date, 'Y', 'N') AS trans_after_response,
       insurance_name AS remit_carrier, trans_carrier
FROM response_action_list LEFT JOIN summarize_account_payments USING (cust_id, pat_acct)
WHERE contains(x12_response, '835-B13')
