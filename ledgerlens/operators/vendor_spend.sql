-- uses: L
SELECT vendor_name, local_vendor,
       coalesce(sum(amount_spent), 0)::DECIMAL(28,2) AS amount_spent,
       CAST(count(txn_id) AS BIGINT) AS transactions
FROM L
WHERE vendor_name IS NOT NULL AND vendor_name <> 'Not Applicable' AND local_vendor IS NOT NULL
GROUP BY vendor_name, local_vendor
ORDER BY amount_spent DESC, vendor_name, local_vendor
