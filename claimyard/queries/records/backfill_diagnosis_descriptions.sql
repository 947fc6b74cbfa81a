-- uses: records_awaiting_description
WITH pieces AS (
    SELECT DISTINCT pm_sk, unnest(string_split(codes, ',')) AS term FROM records_awaiting_description
), texts AS (
    SELECT pm_sk, upper(replace(string_agg(term || '|' || value, '@' ORDER BY term, entry_id), '''', '')) AS dx_code_desc
    FROM pieces JOIN lookup_lists USING (term)
    WHERE list_name = 'diagnosis'
    GROUP BY pm_sk
)
SELECT pm_sk, codes, dx_code_desc, if(dx_code_desc IS NULL, 'unknown', 'updated') AS outcome
FROM records_awaiting_description LEFT JOIN texts USING (pm_sk)
