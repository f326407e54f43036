-- uses: vendor_totals
SELECT vendor_name, amount_spent,
       CAST(amount_spent AS DOUBLE)
           / NULLIF(CAST((SELECT sum(amount_spent) FROM vendor_totals) AS DOUBLE), 0) * 100.0
           AS share_pct
FROM vendor_totals
ORDER BY amount_spent DESC, vendor_name
LIMIT 1
