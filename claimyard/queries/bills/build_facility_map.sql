-- uses: staged_documents, repair_facility_names
WITH doubtful AS (
    SELECT DISTINCT cust_id, doc['facility'] AS incoming_name, doc['facility_npi'] AS facility_npi,
           count(*) OVER (PARTITION BY doc['facility']) AS name_count
    FROM staged_documents
    WHERE domestic AND reason ILIKE '%facility name%'
), fixed AS (
    SELECT DISTINCT old_facility AS incoming_name, doc['facility_npi'] AS facility_npi, facility
    FROM repair_facility_names JOIN staged_documents USING (id)
    WHERE outcome = 'fixed'
)
SELECT cust_id, incoming_name, facility_npi, coalesce(facility, '') AS canonical_name, name_count
FROM doubtful LEFT JOIN fixed USING (incoming_name, facility_npi)
