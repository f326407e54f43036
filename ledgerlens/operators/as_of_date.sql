-- uses: L
SELECT max(txn_date) AS as_of FROM L
