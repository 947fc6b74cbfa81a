-- uses: latest_responses
SELECT cust_id, pat_acct, insurance_name, created_at AS latest_at,
       string_agg(DISTINCT code, ';  ' ORDER BY code) AS x12_response, round(max(charges))::DECIMAL(18, 0) AS claim_charge
FROM latest_responses
GROUP BY ALL
