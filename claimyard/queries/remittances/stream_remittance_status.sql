-- uses: reconcile_remittances
SELECT cust_id, pat_acct, remit_carrier, latest_response, remit_payment, tot_trans_amt, latest_cust_trans,
       trans_meet_payment, trans_after_response
FROM reconcile_remittances
