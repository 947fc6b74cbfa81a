-- Every document of the billing records, bills and dumps, with its stated total, its line sum and the verdict on them.
WITH texts AS (
    SELECT 'record' AS origin, pm_sk AS origin_key, content FROM pre_billing
    UNION ALL
    SELECT 'bill', id, content FROM raw_bills
    UNION ALL
    SELECT 'dump ' || file_name, line_no, if(regexp_matches(line, '^[[:space:]]{0,6}\{'), line, NULL)
    FROM file_lines
    WHERE folder = 'dump'
), parsed AS (
    SELECT origin, origin_key,
           CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{') AND NOT regexp_matches(content, ',\s*\}\s*$')
                THEN from_json(content, '"MAP(VARCHAR, VARCHAR)"') END AS doc
    FROM texts
), amounts AS (
    SELECT *,
           TRY_CAST(regexp_extract(doc['total_charges'], '^\s*(-?0*\d{0,12}(\.\d*)?)\s*$', 1) AS DECIMAL(18, 2)) AS stated,
           [TRY_CAST(regexp_extract(e.value, '^\s*(-?0*\d{0,12}(\.\d*)?)\s*$', 1) AS DECIMAL(18, 2))
            FOR e IN map_entries(doc)
            IF contains(e.key, 'LX') AND contains(e.key, 'charge') AND NOT contains(e.key, 'non_covered')
               AND e.value <> ''] AS charges
    FROM parsed
)
SELECT origin, origin_key, doc, stated,
       if(list_count(charges) < len(charges), NULL, coalesce(list_sum(charges), 0))::DECIMAL(18, 2) AS line_sum,
       CASE WHEN stated IS NULL OR line_sum IS NULL OR line_sum <= 0 THEN 'unusable' WHEN stated = line_sum THEN 'balanced'
            WHEN stated BETWEEN 0 AND 2 * line_sum THEN 'repairable' ELSE 'too_far' END AS verdict
FROM amounts
