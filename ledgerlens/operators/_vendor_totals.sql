-- uses: L
SELECT vendor_name, coalesce(sum(amount_spent), 0)::DECIMAL(28,2) AS amount_spent
FROM L
WHERE vendor_name IS NOT NULL AND vendor_name <> 'Not Applicable'
GROUP BY vendor_name
