-- uses: record_documents, short_company_names
SELECT name AS employer, clean_name, count(*) AS records
FROM record_documents JOIN short_company_names ON name = doc['employer']
GROUP BY ALL
