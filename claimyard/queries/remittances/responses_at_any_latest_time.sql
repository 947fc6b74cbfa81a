-- uses: actionable_responses
WITH judged AS (
    SELECT *, created_at < max(created_at) OVER (PARTITION BY cust_id, pat_acct, insurance_name) AS stale
    FROM actionable_responses
)
SELECT * FROM judged QUALIFY bool_or(NOT stale) OVER (PARTITION BY cust_id, created_at)
