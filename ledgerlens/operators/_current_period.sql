-- uses: L
SELECT year, month FROM L
WHERE txn_date = (SELECT max(txn_date) FROM L)
ORDER BY row_seq
LIMIT 1
