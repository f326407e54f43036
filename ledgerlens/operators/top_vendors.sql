-- uses: vendor_spend
SELECT CAST(row_number() OVER (ORDER BY amount_spent DESC, vendor_name, local_vendor) AS INTEGER)
           AS rank,
       vendor_name, local_vendor, amount_spent, transactions
FROM vendor_spend
ORDER BY rank
LIMIT 10
