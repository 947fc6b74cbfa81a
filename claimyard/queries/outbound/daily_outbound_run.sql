-- uses: dump_documents, parse_claim_dumps, drop_unresolved_claims, screen_loss_dates, audit_claim_dumps
SELECT file_name,
       CASE WHEN parsed.outcome <> 'claim' THEN parsed.outcome
            WHEN doc['vx_pm_sk'] IS NULL THEN 'no_key'
            WHEN kept.vx_pm_sk IS NULL THEN 'unresolved'
            WHEN screened.outcome <> 'kept' THEN screened.outcome
            WHEN audited.tax_id IS NULL THEN 'missing_field'
            ELSE 'sent' END AS outcome,
       count(*) AS line_count, coalesce(sum(stated), 0)::DECIMAL(18, 2) AS charges
FROM dump_documents
JOIN parse_claim_dumps AS parsed USING (file_name, line_no)
LEFT JOIN drop_unresolved_claims AS kept USING (file_name, line_no)
LEFT JOIN screen_loss_dates AS screened USING (file_name, line_no)
LEFT JOIN audit_claim_dumps AS audited USING (file_name, line_no)
GROUP BY 1, 2
