-- uses: claim_documents
SELECT * FROM raw_bills JOIN claim_documents ON origin = 'bill' AND origin_key = id
