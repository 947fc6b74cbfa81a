-- uses: records_awaiting_description
SELECT pm_sk, (row_number() OVER (ORDER BY pm_sk))::INTEGER AS batch_position, cust_id, codes
FROM records_awaiting_description
QUALIFY batch_position <= 2000
