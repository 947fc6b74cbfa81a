-- uses: release_city_fixes, bill_documents
SELECT fixes.cust_id, count(*) FILTER (city_fixed) AS fixed, count(*) FILTER (doc['claim_type'] = '837P') AS professional,
       count(*) AS bills, released
FROM release_city_fixes AS fixes JOIN bill_documents USING (id)
GROUP BY ALL
