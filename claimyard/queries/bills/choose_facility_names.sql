-- uses: bill_documents, clean_registry_names, generic_facility_terms
WITH pairs AS (
    SELECT DISTINCT doc['facility'] AS facility, doc['facility_npi'] AS facility_npi
    FROM bill_documents
    WHERE facility IS NOT NULL
), known AS (
    SELECT *, upper(coalesce(array_to_string([p FOR p IN string_split(facility, '_') IF length(p) > 3], ' '), '')) AS incoming,
           (SELECT arg_max(value, entry_id) FROM lookup_lists
            WHERE list_name = 'facility_override' AND contains(facility, term)) AS override
    FROM pairs LEFT JOIN clean_registry_names ON npi = facility_npi
), scored AS (
    SELECT *, len([w FOR w IN string_split(legal_base, ' ') IF contains(incoming, w)]) AS legal_score,
           len([w FOR w IN string_split(other_base, ' ') IF contains(incoming, w)]) AS other_score,
           list_reduce([g FOR g IN generic_terms IF contains(incoming, g)], lambda a, b: if(length(b) > length(a), b, a), '')
               AS kind
    FROM known, generic_facility_terms
)
SELECT facility, facility_npi,
       CASE WHEN override IS NOT NULL THEN 'override' WHEN legal_base IS NOT NULL THEN 'registry' ELSE 'unresolved' END
           AS source,
       CASE source WHEN 'override' THEN split_part(override, '|', 1)
                   WHEN 'registry' THEN trim(if(other_base <> '' AND other_score > legal_score, other_base, legal_base)
                                             || ' ' || kind, ' ') END AS new_name,
       CASE source WHEN 'override' THEN split_part(override, '|', 2) WHEN 'registry' THEN facility_npi END AS new_npi
FROM scored
