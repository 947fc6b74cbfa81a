-- uses: staged_documents, repair_facility_names, repair_city_state, repair_charges
WITH patches AS (
    SELECT id, 'facility' AS repair, MAP {'facility': facility, 'holding_flag': holding_flag, 'reject_flag': reject_flag} AS patch
    FROM repair_facility_names WHERE outcome = 'fixed'
    UNION ALL
    SELECT id, 'city_state', MAP {'patient_city': patient_city, 'patient_state': patient_state}
    FROM repair_city_state WHERE outcome = 'fixed'
    UNION ALL
    SELECT id, 'city_state', MAP {'holding_flag': holding_flag, 'reject_flag': reject_flag}
    FROM repair_city_state WHERE outcome <> 'unresolved'
    UNION ALL
    SELECT id, 'charges', map_concat(
               MAP {'holding_flag': holding_flag, 'reject_flag': reject_flag},
               if(outcome = 'fixed', MAP {'total_charges': total_charges, 'balance': balance},
                  MAP {'holding_info': holding_info, 'reject_info': reject_info}))
    FROM repair_charges WHERE outcome <> 'unresolved'
    UNION ALL
    SELECT id, 'zip', MAP {'patient_zip': left(doc['patient_zip'], 5)}
    FROM staged_documents WHERE domestic AND length(doc['patient_zip']) > 5
)
SELECT id, repair, key AS field, doc[key] AS old_value, value AS new_value
FROM (SELECT id, repair, unnest(map_entries(patch), recursive := true) FROM patches) JOIN staged_documents USING (id)
