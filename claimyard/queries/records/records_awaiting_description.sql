-- uses: record_documents
SELECT pm_sk, cust_id, translate(doc['diagnoses'], '. ', '') AS codes
FROM record_documents
WHERE status IN ('PB', 'W') AND doc['claim_type'] = '837P' AND NOT map_contains(doc, 'dx_code_desc')
