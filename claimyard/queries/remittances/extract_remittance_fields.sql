SELECT cust_id, pat_acct, insurance_name, created_at, note,
       nullif(regexp_extract(note, '(?s)\((.*[^)])', 1), '') AS claim_adj_seg,
       TRY_CAST(left(regexp_extract(note, '# (\d+)', 1), 30) AS DECIMAL(30, 0)) AS remit_check_num,
       TRY_CAST(replace(regexp_extract(split_part(note, '$', 2), '^\d+(,\d{3})*(\.\d+)?'), ',', '') AS DECIMAL(18, 0))
           AS remit_payment
FROM claim_responses
WHERE code = '835-B13'
