-- uses: L
SELECT level, year, ownership, local_vendor, amount_spent,
       100.0 * amount_spent / nullif(max(amount_spent) FILTER (WHERE level = 'year') OVER (PARTITION BY year), 0) AS share_pct,
       100.0 * documented / nullif(expected, 0) AS documented_pct, vendors_n
FROM (
    SELECT CASE grouping(ownership, local_vendor) WHEN 0 THEN 'detail' WHEN 1 THEN 'ownership' WHEN 2 THEN 'local' ELSE 'year' END AS level,
           year, ownership, local_vendor,
           CAST(sum(coalesce(amount_spent, 0)) AS DECIMAL(28,2)) AS amount_spent,
           CAST(sum(amount_spent) FILTER (WHERE is_receipt AND receipt_attached = 'Yes') AS DOUBLE) AS some_documented,
           coalesce(some_documented, 0) AS documented,
           CAST(sum(amount_spent) FILTER (WHERE is_receipt) AS DOUBLE) AS expected,
           count(DISTINCT vendor_name) AS vendors_n
    FROM (
        SELECT *, categorization_status IS DISTINCT FROM 'Not Applicable'
                  AND receipt_attached IS DISTINCT FROM 'Not Applicable' AS is_receipt
        FROM L WHERE vendor_name IS DISTINCT FROM 'Not Applicable'
    )
    GROUP BY GROUPING SETS ((year), (year, ownership), (year, local_vendor), (year, ownership, local_vendor))
)
