-- uses: record_documents, short_company_names
SELECT pm_sk, name AS employer, short_name, tier FROM record_documents JOIN short_company_names ON name = doc['employer']
