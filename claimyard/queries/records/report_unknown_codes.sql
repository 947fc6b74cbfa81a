-- uses: backfill_diagnosis_descriptions, match_diagnosis_codes
SELECT code, count(*) AS records, count(*) FILTER (outcome = 'unknown') AS blocked_records, min(pm_sk) AS first_pm_sk
FROM backfill_diagnosis_descriptions JOIN match_diagnosis_codes USING (pm_sk)
WHERE description IS NULL
GROUP BY code
