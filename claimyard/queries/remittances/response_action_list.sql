-- uses: latest_responses, record_documents
WITH classes AS (
    SELECT pm_sk, cust_id, claim_type AS party, if(contains(doc['claim_type'], 'I'), 'Inst', 'Prof') AS class
    FROM record_documents
)
SELECT cust_id, pat_acct, insurance_name, created_at::DATE AS response_date, master_id, cust_name,
       string_agg(DISTINCT claim_num, ';  ' ORDER BY claim_num) AS claim_num,
       string_agg(DISTINCT pm_sk::VARCHAR, '; ' ORDER BY pm_sk::VARCHAR) AS pm_sk,
       string_agg(DISTINCT class, '; ' ORDER BY class) AS inst_prof, string_agg(DISTINCT party, '; ' ORDER BY party) AS fp_tp,
       round(max(charges))::DECIMAL(18, 0) AS claim_charge, string_agg(DISTINCT code, ';  ' ORDER BY code) AS x12_response,
       string_agg(DISTINCT note, ';  ' ORDER BY note) AS user_note
FROM latest_responses LEFT JOIN classes USING (pm_sk, cust_id) LEFT JOIN customers USING (cust_id)
GROUP BY ALL
