-- uses: release_city_fixes, bill_documents
SELECT fixes.cust_id,
       map_concat(doc, MAP {'patient_city': patient_city, 'patient_state': patient_state, 'holding_flag': 'N',
                            'reject_flag': 'N'}) AS document
FROM release_city_fixes AS fixes JOIN bill_documents USING (id)
WHERE released
