-- uses: claim_documents
SELECT * FROM pre_billing JOIN claim_documents ON origin = 'record' AND origin_key = pm_sk
