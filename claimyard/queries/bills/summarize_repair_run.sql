-- uses: staged_documents, repair_facility_names, repair_city_state, repair_charges
WITH tried AS (
    SELECT 'facility' AS repair, id, outcome FROM repair_facility_names
    UNION ALL SELECT 'city_state', id, outcome FROM repair_city_state
    UNION ALL SELECT 'charges', id, outcome FROM repair_charges
), outcomes AS (
    FROM tried
    UNION ALL
    SELECT 'zip', id, 'fixed' FROM staged_documents WHERE domestic AND length(doc['patient_zip']) > 5
    UNION ALL
    SELECT 'all', id, CASE WHEN bool_or(outcome = 'rejected') THEN 'rejected'
                           WHEN bool_or(outcome <> 'unresolved') THEN 'fixed' ELSE 'unresolved' END
    FROM staged_documents LEFT JOIN tried USING (id)
    WHERE domestic
    GROUP BY id
)
SELECT repair, count(id) AS attempted, count(*) FILTER (outcome IN ('fixed', 'allowed')) AS changed,
       count(*) FILTER (outcome = 'rejected') AS rejected, count(*) FILTER (outcome = 'unresolved') AS remaining
FROM unnest(['facility', 'city_state', 'charges', 'zip', 'all']) AS repairs(repair) LEFT JOIN outcomes USING (repair)
GROUP BY repair
