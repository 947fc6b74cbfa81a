-- uses: staged_documents, address_matches
WITH judged AS (
    SELECT *, coalesce(contains(reason, 'bad city name:') AND match_try <= 2, false) AS city_fixed
    FROM staged_documents LEFT JOIN address_matches USING (origin, origin_key)
)
SELECT id, cust_id, cust_name, if(city_fixed, city, doc['patient_city']) AS patient_city,
       if(city_fixed, state, doc['patient_state']) AS patient_state, if(city_fixed, 'N', doc['holding_flag']) AS holding_flag,
       if(city_fixed, 'N', doc['reject_flag']) AS reject_flag, city_fixed,
       bool_and(city_fixed AND doc['claim_type'] IS NOT DISTINCT FROM '837P') OVER (PARTITION BY cust_id) AS released
FROM judged
