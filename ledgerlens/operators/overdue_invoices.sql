-- uses: L
SELECT row_seq, txn_id, vendor_name, due_date, amount_spent FROM L
WHERE payment_status = 'Pending' AND due_date < (SELECT max(txn_date) FROM L)
