-- The field that each kind of noted correction sets, and the pattern that captures its new value.
SELECT *
FROM (VALUES ('employer', '^\d{7}[[:space:]]\|[[:space:]].*\(changed to (.*)\)$'),
             ('patient_zip', '^I\d{7}.*\(to add zip (\d{5})\)$')) AS forms(field, pattern)
