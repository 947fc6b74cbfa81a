-- uses: repair_pending_bills
SELECT * EXCLUDE (cust_id, cust_name, pat_acct) FROM repair_pending_bills
