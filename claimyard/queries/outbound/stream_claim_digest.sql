-- uses: audit_claim_dumps, drop_unresolved_claims
SELECT * FROM audit_claim_dumps SEMI JOIN drop_unresolved_claims USING (file_name, line_no)
