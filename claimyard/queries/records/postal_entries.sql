-- The distinct directory entries with the form in which they are compared.
SELECT DISTINCT *,
       trim(regexp_replace(upper(street), '([^[:^punct:]&]|[[:space:]])+', ' ', 'g'), ' ') AS street_key,
       trim(regexp_replace(upper(city), '([^[:^punct:]&]|[[:space:]])+', ' ', 'g'), ' ') AS city_key,
       trim(regexp_replace(upper(state), '([^[:^punct:]&]|[[:space:]])+', ' ', 'g'), ' ') AS state_key
FROM address_directory
