-- uses: feed_headers
WITH characters AS (
    SELECT file_name, unnest(string_split(header, '')) AS mark, generate_subscripts(string_split(header, ''), 1) AS place
    FROM feed_headers
), best AS (
    SELECT file_name, mark, count(*) AS occurrences
    FROM characters
    WHERE regexp_matches(mark, '[^\pL0-9_]')
    GROUP BY file_name, mark
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, min(place)) = 1
)
SELECT file_name, coalesce(mark, '|') AS delimiter, coalesce(occurrences, 0)::INTEGER AS occurrences
FROM feed_headers LEFT JOIN best USING (file_name)
