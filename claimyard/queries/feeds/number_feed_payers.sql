-- uses: kept_feed_records
WITH slots AS (
    SELECT file_name, line_no, n,
           [cell[name || '_' || n] FOR name IN
               ['PAYOR_NAME', 'HEALTH_PLAN_ID', 'PRIOR_PAYMENTS', 'ESTIMATED_AMT_DUE', 'INSURED_LAST_NAME',
                'INSURED_FIRST_NAME', 'PAT_REL_TO_INSURED', 'GROUP_NAME', 'INS_GROUP_NUMBER', 'TREAT_AUTH_NUMBER',
                'DOC_CONTROL_NUMBER', 'EMPLOYER_NAME']] AS f
    FROM kept_feed_records, range(1, 6) AS slots(n)
), filled AS (
    SELECT *, (f[1] || f[8]) ILIKE '%QUILLBROOK%' AS own,
           [ltrim(regexp_replace(regexp_replace(m, '^(-?)0+([1-9.])', '\1\2'), '^(-?)\.', '\10.'), '-') FOR m IN f[3:4]]
               AS money
    FROM slots
    WHERE array_to_string(f, '') <> ''
)
SELECT file_name, line_no,
       if(own, 0, row_number() OVER (PARTITION BY file_name, line_no, own ORDER BY n))::INTEGER AS payer_no,
       f[1] AS payer_name, f[2] AS insurance_plan_id, money[1] AS payment, money[2] AS balance, f[5] AS sub_lastname,
       f[6] AS sub_firstname, f[7] AS pat_relation, f[8] AS group_name, f[9] AS insurance_group_number,
       f[10] AS ref_f8_info, f[11] AS claim_number, f[12] AS guarantor_employer
FROM filled
QUALIFY NOT own OR n = max(n) OVER (PARTITION BY file_name, line_no, own)
