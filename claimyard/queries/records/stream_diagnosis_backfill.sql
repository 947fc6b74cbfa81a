-- uses: record_documents, backfill_diagnosis_descriptions
SELECT pm_sk, coalesce(outcome, 'untouched') AS outcome, coalesce(dx_code_desc, doc['dx_code_desc']) AS dx_code_desc
FROM record_documents LEFT JOIN backfill_diagnosis_descriptions USING (pm_sk)
