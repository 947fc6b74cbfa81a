-- uses: ingest_claim_feed, attach_feed_service_lines
WITH claims AS (
    SELECT file_name, line_count, map_concat(document, service_fields) AS doc
    FROM ingest_claim_feed JOIN attach_feed_service_lines USING (file_name, line_no)
), amounts AS (
    SELECT file_name, line_count,
           TRY_CAST(regexp_extract(doc['total_charges'], '^\s*(-?0*\d{0,12}(\.\d*)?)\s*$', 1) AS DECIMAL(18, 2)) AS stated,
           [TRY_CAST(regexp_extract(e.value, '^\s*(-?0*\d{0,12}(\.\d*)?)\s*$', 1) AS DECIMAL(18, 2))
            FOR e IN map_entries(doc)
            IF contains(e.key, 'LX') AND contains(e.key, 'charge') AND NOT contains(e.key, 'non_covered')
               AND e.value <> ''] AS charges
    FROM claims
), sums AS (
    SELECT *, if(list_count(charges) < len(charges), NULL, coalesce(list_sum(charges), 0))::DECIMAL(18, 2) AS line_sum FROM amounts
)
SELECT file_name,
       CASE WHEN stated IS NULL OR line_sum IS NULL OR line_sum <= 0 THEN 'unusable' WHEN stated = line_sum THEN 'balanced'
            WHEN stated BETWEEN 0 AND 2 * line_sum THEN 'repairable' ELSE 'too_far' END AS verdict,
       count(*) AS claims, sum(line_count)::BIGINT AS service_lines,
       coalesce(sum(stated), 0)::DECIMAL(18, 2) AS stated_charges, coalesce(sum(line_sum), 0)::DECIMAL(18, 2) AS line_charges
FROM sums
GROUP BY ALL
