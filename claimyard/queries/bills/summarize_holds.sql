-- uses: repair_pending_bills
SELECT holding_flag, count(DISTINCT pat_acct) AS pat_accts, count(*) AS records FROM repair_pending_bills GROUP BY ALL
