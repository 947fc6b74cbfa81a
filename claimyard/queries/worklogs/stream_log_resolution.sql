-- uses: resolve_billing_log
SELECT * FROM resolve_billing_log
