-- uses: record_documents, address_matches
SELECT pm_sk, match_try,
       regexp_replace(street, '[[:space:]]*-+[[:space:]]*', ' ', 'g') || ',' || city || ',' || state || ' ' || zip5
           || coalesce(zip4, '') AS address
FROM record_documents LEFT JOIN address_matches USING (origin, origin_key)
