-- uses: record_documents
WITH entries AS (
    SELECT pm_sk, unnest(map_entries(doc), recursive := true) FROM record_documents
), winners AS (
    SELECT pm_sk, regexp_extract(key, '\d+')::INTEGER AS line_number, regexp_extract(key, '(?s)_(.+)', 1) AS name, value
    FROM entries
    WHERE regexp_full_match(key, '(?s)LX\d{2,3}_.+')
    QUALIFY row_number() OVER (PARTITION BY pm_sk, line_number, name ORDER BY length(key)) = 1
), lines AS (
    SELECT pm_sk, line_number, map_from_entries(list((name, value))) AS f FROM winners GROUP BY pm_sk, line_number
)
SELECT pm_sk, line_number,
       CASE WHEN regexp_full_match(f['service_date'], '\d{8}') AND f['service_date'] >= '0001'
            THEN try_strptime(f['service_date'], '%Y%m%d')::DATE END AS service_date,
       f['revenue_code'] AS revenue_code, f['cpt_code'] AS cpt_code, f['modifier1'] AS modifier1,
       TRY_CAST(regexp_extract(f['charge'], '^\s*(-?0*\d{0,12}(\.\d*)?)\s*$', 1) AS DECIMAL(18, 2)) AS charge,
       TRY_CAST(regexp_extract(f['non_covered_charge'], '^\s*(-?0*\d{0,12}(\.\d*)?)\s*$', 1) AS DECIMAL(18, 2))
           AS non_covered_charge,
       TRY_CAST(regexp_extract(f['unit_quantity'], '^\d{1,9}$') AS INTEGER) AS unit_quantity
FROM lines
