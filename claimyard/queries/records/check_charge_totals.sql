-- uses: record_documents
SELECT pm_sk, stated AS total_charges, line_sum,
       if(verdict = 'unusable', NULL, abs(stated - line_sum)::DOUBLE / line_sum::DOUBLE) AS discrepancy, verdict
FROM record_documents
