-- uses: kept_feed_records, number_feed_payers
WITH payers AS (
    SELECT file_name, line_no, sum(TRY_CAST(regexp_extract(payment, '^\s*(-?0*\d{0,12}(\.\d*)?)\s*$', 1) AS DECIMAL(18, 2))) AS paid
    FROM number_feed_payers
    WHERE payer_no > 0
    GROUP BY file_name, line_no
)
SELECT file_name, line_no,
       TRY_CAST(regexp_extract(cell['AMT_PAID'], '^\s*(-?0*\d{0,12}(\.\d*)?)\s*$', 1) AS DECIMAL(18, 2)) AS header_payment,
       coalesce(paid, 0)::DECIMAL(18, 2) AS payer_payments, greatest(header_payment, payer_payments) AS payment
FROM kept_feed_records LEFT JOIN payers USING (file_name, line_no)
