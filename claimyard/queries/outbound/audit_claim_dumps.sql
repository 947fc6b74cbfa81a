-- uses: dump_documents
SELECT file_name, line_no, coalesce(if(doc['holding_info'] = '', doc['reject_info'], doc['holding_info']), '') AS pending_info,
       coalesce(doc['billing_provider_taxid'], '') AS tax_id, coalesce(doc['claim_type'], '') AS inst_prof,
       coalesce(doc['cust_id'], '') AS cust_id, coalesce(doc['pat_acct'], '') AS pat_acct,
       coalesce(doc['vx_carrier_claim_number'], '') AS claim_num, coalesce(doc['vx_pm_sk'], '') AS pm_sk,
       coalesce(doc['vx_carrier_name'], '') AS insurance_name, coalesce(doc['patient_city'], '') AS pat_city,
       coalesce(doc['facility'], '') AS facility, coalesce(doc['total_charges'], '') AS total_charges,
       line_sum AS sum_svc_lines, coalesce(doc['holding_flag'], '') AS holding_flag,
       coalesce(doc['reject_flag'], '') AS reject_flag, coalesce(doc['vx_carrier_lob'], '') AS carrier_lob
FROM dump_documents
WHERE list_has_all(map_keys(doc),
                   ['billing_provider_taxid', 'claim_type', 'cust_id', 'pat_acct', 'patient_city', 'total_charges'])
