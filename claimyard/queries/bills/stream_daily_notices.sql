-- uses: bill_documents
SELECT DISTINCT created_at::DATE AS notice_date, 'city names to fix for customer ' || cust_id AS message
FROM bill_documents
WHERE queue = 'pending' AND cust_id IS NOT NULL AND created_at IS NOT NULL AND contains(doc['holding_info'], 'bad city name:')
