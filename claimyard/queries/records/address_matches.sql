-- The first try that hits, with its directory entry, for each patient address and each address requested in a log.
-- uses: claim_documents, zip_requests, postal_entries
WITH typed AS (
    SELECT origin, origin_key, [doc['patient_addr1'], doc['patient_city'], doc['patient_state']] AS parts,
           nullif(left(doc['patient_zip'], 5), '') AS zip
    FROM claim_documents
    UNION ALL
    SELECT 'log ' || file_name, line_no, string_split(address, ','), NULL FROM zip_requests
), normal AS (
    SELECT origin, origin_key, zip, [nullif(trim(regexp_replace(upper(p), '([^[:^punct:]&]|[[:space:]])+', ' ', 'g'), ' '), '') FOR p IN parts] AS k,
           string_split(k[1], ' ') AS words
    FROM typed
), wanted AS (
    SELECT *, array_to_string(words[1:list_position([w IN suffixes FOR w IN words], true)], ' ') AS cut_street
    FROM normal, (SELECT list(term) AS suffixes FROM lookup_lists WHERE list_name = 'street_suffix')
), fits AS (
    SELECT 1 AS match_try, * FROM wanted JOIN postal_entries ON k[1] = street_key AND zip = zip5
    UNION ALL
    SELECT 2, * FROM wanted JOIN postal_entries ON k[1] = street_key AND k[2] = city_key AND k[3] = state_key
    UNION ALL
    SELECT 3, * FROM wanted JOIN postal_entries ON cut_street = street_key AND k[2] = city_key AND k[3] = state_key
), hits AS (
    FROM fits QUALIFY count(*) OVER (PARTITION BY origin, origin_key, match_try) = 1
)
SELECT origin, origin_key, match_try, street, city, state, zip5, zip4
FROM hits
QUALIFY row_number() OVER (PARTITION BY origin, origin_key ORDER BY match_try) = 1
