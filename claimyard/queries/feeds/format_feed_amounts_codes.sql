-- uses: kept_feed_records
SELECT file_name, line_no,
       regexp_replace(regexp_replace(cell['TOTAL_CLAIM_CHARGE_AMT'], '^(-?)0+([1-9.])', '\1\2'), '^(-?)\.', '\10.')
           AS total_charges,
       left(cell['FAC_CODE_PLACE_OF_SRVC'], 2) AS facility_code,
       right(cell['FAC_CODE_PLACE_OF_SRVC'], 1) AS claim_frequency,
       replace(cell['PRNCPL_DIAG_CD'], '.', '') AS principal_diagnosis,
       replace(cell['ADMIT_DIAG_CD'], '.', '') AS admission_diagnosis,
       if(contains(cell['PATIENT_PHONE'], '999999'), '', cell['PATIENT_PHONE']) AS patient_phone
FROM kept_feed_records
