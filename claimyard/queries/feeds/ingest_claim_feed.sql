-- uses: map_feed_records, format_feed_dates, format_feed_amounts_codes, pack_feed_code_groups
-- uses: number_feed_payers, total_feed_payments
WITH derived AS (
    SELECT * EXCLUDE (header_payment, payer_payments, payment), payment::VARCHAR AS payment, total_charges AS balance,
           file_name AS data_file, '1001' AS cust_id, '837I' AS claim_type, 'N' AS holding_flag, '' AS holding_info,
           '1' AS output_id, 'N' AS historical, 'Y' AS due_to_accident
    FROM format_feed_dates
    JOIN format_feed_amounts_codes USING (file_name, line_no)
    JOIN pack_feed_code_groups USING (file_name, line_no)
    JOIN total_feed_payments USING (file_name, line_no)
), entries AS (
    SELECT file_name, line_no, unnest(map_entries(fields), recursive := true), 0 AS layer
    FROM map_feed_records SEMI JOIN derived USING (file_name, line_no)
    UNION ALL
    SELECT file_name, line_no, name, value, 1 FROM (UNPIVOT derived ON COLUMNS(* EXCLUDE (file_name, line_no)))
    UNION ALL
    SELECT file_name, line_no, 'OP' || payer_no || '_' || replace(name, 'ref_f8', 'REF_F8'), value, 1
    FROM (UNPIVOT number_feed_payers ON COLUMNS(* EXCLUDE (file_name, line_no, payer_no)))
)
SELECT file_name, line_no, map_from_entries(list((key, value))) AS document
FROM (SELECT file_name, line_no, key, arg_max(value, layer) AS value FROM entries GROUP BY ALL)
GROUP BY file_name, line_no
