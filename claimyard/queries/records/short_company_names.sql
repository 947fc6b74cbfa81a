-- Every employer and every name requested in a log, cleaned and abbreviated.
-- To replace whole words only, each word is put between angle brackets, which no cleaned name holds.
-- uses: record_documents, name_requests
WITH names AS (
    SELECT doc['employer'] AS name FROM record_documents UNION SELECT name FROM name_requests
), spaced AS (
    SELECT name, trim(regexp_replace(name, '([^[:^punct:]&]|[[:space:]])+', ' ', 'g'), ' ') AS text FROM names
), cut AS (
    SELECT name, list_reduce(
               ['DBA', 'LLC', 'INC', 'COMPANY', 'CO', 'CORP', 'CORPORATION', 'ATTN', 'PC', 'FKA'],
               lambda t, m: if(list_contains(string_split(t, ' '), '<' || m || '>'), split_part(t, '<' || m || '>', 1), t),
               replace(regexp_replace(text, '[\pL0-9_]+', '<\0>', 'g'), '<C> <O>', '<CO>')) AS marked,
           string_split(translate(marked, '<>', ''), ' ') AS words
    FROM spaced
    WHERE name IS NOT NULL
), cleaned AS (
    SELECT name, coalesce(array_to_string(list_filter(words, lambda w, i: w <> '' AND list_position(words, w) = i), ' '), '')
               AS clean_name
    FROM cut
), rules AS (
    SELECT list([term, value] ORDER BY entry_id) FILTER (list_name = 'name_substring') AS substrings,
           list([regexp_replace(term, '[\pL0-9_]+', '<\0>', 'g'), value] ORDER BY entry_id) FILTER (list_name = 'name_word')
               AS whole_words
    FROM lookup_lists
), first_tier AS (
    SELECT name, clean_name, whole_words,
           list_reduce(substrings, lambda t, r: [trim(regexp_replace(replace(t[1], r[1], r[2]), ' +', ' ', 'g'), ' ')],
                       [clean_name])[1] AS shorter
    FROM cleaned, rules
), second_tier AS (
    SELECT name, clean_name, shorter,
           list_reduce(whole_words, lambda t, r: [trim(regexp_replace(
               translate(replace(regexp_replace(t[1], '[\pL0-9_]+', '<\0>', 'g'), r[1], r[2]), '<>', ''), ' +', ' ', 'g'), ' ')],
               [shorter])[1] AS shortest
    FROM first_tier
)
SELECT name, clean_name, CASE WHEN length(shorter) <= 30 THEN 1 WHEN length(shortest) <= 30 THEN 2 ELSE 3 END AS tier,
       [shorter, shortest, '[' || shortest || ']'][tier] AS short_name
FROM second_tier
