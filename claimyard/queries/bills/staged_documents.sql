-- The staged bills with their document, their issues and the reason shown to staff.
-- uses: bill_documents, stage_pending_bills, classify_hold_issues
SELECT staged.*, issues.* EXCLUDE (id), origin, origin_key, doc, stated, line_sum, verdict,
       coalesce(nullif(staged.notes, ''), nullif(doc['holding_info'], ''), doc['reject_info'], doc['hodling_info']) AS reason
FROM stage_pending_bills AS staged JOIN bill_documents USING (id) JOIN classify_hold_issues AS issues USING (id)
