-- uses: release_city_fixes
WITH states AS (
    SELECT cust_id, queue, gross_charges, false AS afterwards FROM raw_bills
    UNION ALL
    SELECT cust_id, if(id IN (SELECT id FROM release_city_fixes WHERE released), 'accepted', queue), gross_charges, true
    FROM raw_bills
)
SELECT cust_id, queue, count(*) FILTER (NOT afterwards) AS bills_before, count(*) FILTER (afterwards) AS bills_after,
       coalesce(sum(gross_charges) FILTER (afterwards), 0)::DECIMAL(18, 2) AS charges_after
FROM states
GROUP BY cust_id, queue
