-- uses: L
SELECT CAST(row_number() OVER (ORDER BY row_seq) AS INTEGER) AS position,
       row_seq, txn_id, txn_date, vendor_name, amount_spent
FROM (SELECT * FROM L WHERE review_required = 'Yes' ORDER BY row_seq LIMIT 20)
