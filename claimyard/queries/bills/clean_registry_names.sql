-- To find whole words, each word is put between angle brackets while the name is cut.
-- uses: generic_facility_terms
WITH names AS (
    SELECT npi, unnest([true, false]) AS legal, unnest([legal_name, coalesce(other_names[1], '')]) AS name
    FROM provider_registry
), cut AS (
    SELECT npi, legal, list_reduce(
               ['<DBA>', '<INC>', '<LLC>', '<CO>', '<CORP>', '<CORPORATION>'],
               lambda t, m: if(list_contains(string_split(t, ' '), m), split_part(t, m, 1), t),
               regexp_replace(trim(regexp_replace(name, '([^[:^punct:]&]|[[:space:]])+', ' ', 'g'), ' '), '[\pL0-9_]+', '<\0>', 'g')) AS marked
    FROM names
    WHERE name IS NOT NULL
), bases AS (
    SELECT npi, legal, trim(regexp_replace(list_reduce(
               generic_terms, lambda t, g: replace(replace(t, g || 'S', ''), g, ''),
               translate(regexp_replace(marked, '<A> <(CAMPUS|COMPANY)> <OF>.*', ''), '<>', '')), ' +', ' ', 'g'), ' ') AS base
    FROM cut, generic_facility_terms
)
SELECT npi, max(base) FILTER (legal) AS legal_base, max(base) FILTER (NOT legal) AS other_base FROM bases GROUP BY npi
