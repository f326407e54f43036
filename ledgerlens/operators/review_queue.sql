-- uses: L
SELECT row_seq, txn_id, txn_date, vendor_name, amount_spent, anomaly_flag,
       large_expense_flag, budget_alert, ops_note
FROM L WHERE review_required = 'Yes'
ORDER BY row_seq
