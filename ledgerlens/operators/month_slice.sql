-- uses: L, current_period
SELECT row_seq, txn_id, txn_date, day, revenue, amount_spent
FROM L l JOIN current_period p ON l.year = p.year AND l.month = p.month
