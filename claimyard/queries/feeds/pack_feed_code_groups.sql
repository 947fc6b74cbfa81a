-- uses: kept_feed_records
WITH items AS (
    SELECT file_name, line_no, n,
           nullif(raw['CONDITION_CODE_' || n], '') AS condition_information,
           nullif(cell['OCC_CD_AND_DT_CODE_' || n], '') || ':' || compact['OCC_CD_AND_DT_DATE_' || n] AS occurrences,
           nullif(raw['OCC_SP_CODE_' || n], '') || ':' || raw['OCC_SP_START_DATE_' || n] || '-'
               || raw['OCC_SP_END_DATE_' || n] AS occur_spans,
           nullif(cell['VAL_CD_AND_AMT_CODE_' || n], '') || ':' || ltrim(cell['VAL_CD_AND_AMT_VALUE_' || n], '0')
               AS value_information,
           nullif(trim(replace(raw['OTHER_DIAG_CD_' || n], '.', ''), e' \t\n\x0b\f\r'), '') AS other_diagnoses,
           replace(nullif(cell['PAT_RSN_FOR_VISIT_' || n], ''), '.', '') AS patient_reasons,
           nullif(trim(replace(raw['EXT_CAUSE_OF_INJ_CD_' || n], '.', ''), e' \t\n\x0b\f\r'), '') AS external_causes,
           nullif(cell['PRNCPL_PROC_CD_AND_DT_CODE_' || n], '') || ':' || cell['PRNCPL_PROC_CD_AND_DT_DATE_' || n]
               AS principal_procedure,
           nullif(cell['OTH_PROC_CDS_CODE_' || n], '') || ':' || cell['OTH_PROC_CDS_DATE_' || n] AS other_procedures
    FROM kept_feed_records, range(1, 25) AS slots(n)
)
SELECT file_name, line_no, coalesce(string_agg(COLUMNS(* EXCLUDE (file_name, line_no, n)), ',' ORDER BY n), '')
FROM items
GROUP BY file_name, line_no
