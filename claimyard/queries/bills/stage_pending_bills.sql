-- uses: bill_documents
SELECT id, created_at, cust_id, cust_name, pat_acct, gross_charges, if(notes ILIKE '%AUTOLOAD%', NULL, notes) AS notes,
       coalesce(len(regexp_extract_all(doc['patient_zip'], '\d')) IN (5, 9) AND doc['patient_state'] <> 'PR'
                AND doc['patient_addr1'] IS NOT NULL AND doc['patient_city'] IS NOT NULL
                AND NOT EXISTS (FROM lookup_lists
                                WHERE list_name = 'foreign_street' AND contains(lower(doc['patient_addr1']), lower(term)))
                AND doc['patient_city'] NOT IN (SELECT term FROM lookup_lists WHERE list_name = 'foreign_city'),
                false) AS domestic
FROM bill_documents
ANTI JOIN (FROM raw_bills WHERE queue IN ('accepted', 'rejected')) USING (cust_id, pat_acct)
LEFT JOIN customers USING (cust_id)
WHERE queue = 'pending' AND NOT processed AND DATE '2024-06-30' - created_at::DATE < 30
