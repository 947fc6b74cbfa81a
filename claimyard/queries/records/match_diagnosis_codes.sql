-- uses: record_documents
WITH lists AS (
    SELECT pm_sk, string_split(translate(doc['diagnoses'], '. ', ''), ',') AS pieces FROM record_documents
), codes AS (
    SELECT pm_sk, unnest(pieces) AS code, generate_subscripts(pieces, 1) AS place FROM lists
)
SELECT pm_sk, code, min(place)::INTEGER AS code_position, arg_min(value, entry_id) AS description
FROM codes LEFT JOIN (FROM lookup_lists WHERE list_name = 'diagnosis') ON term = code
WHERE code <> ''
GROUP BY pm_sk, code
