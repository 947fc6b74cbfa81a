-- DuckDB measures distance in bytes, so characters beyond ASCII are replaced by a single byte first.
-- uses: record_documents, address_matches, postal_entries
WITH missed AS (
    SELECT pm_sk, left(doc['patient_zip'], 5) AS zip5,
           trim(regexp_replace(upper(doc['patient_addr1']), '([^[:^punct:]&]|[[:space:]])+', ' ', 'g'), ' ') AS typed_street
    FROM record_documents ANTI JOIN address_matches USING (origin, origin_key)
), pairs AS (
    SELECT DISTINCT pm_sk, typed_street, street_key,
           levenshtein(regexp_replace(typed_street, '[^[:ascii:]]', '?', 'g'),
                       regexp_replace(street_key, '[^[:ascii:]]', '?', 'g')) AS edits
    FROM missed JOIN postal_entries USING (zip5)
    WHERE zip5 <> '' AND typed_street <> '' AND split_part(typed_street, ' ', 1) = split_part(street_key, ' ', 1)
)
SELECT pm_sk, typed_street, first(street_key ORDER BY edits, street_key) AS suggested_street,
       min(edits)::INTEGER AS distance, count(*) AS candidates
FROM pairs
WHERE edits IN (1, 2)
GROUP BY pm_sk, typed_street
