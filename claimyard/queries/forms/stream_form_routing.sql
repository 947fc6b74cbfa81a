-- uses: verify_tax_forms
SELECT status, count(*) AS forms, count(tax_id) AS with_tax_id FROM verify_tax_forms GROUP BY status
