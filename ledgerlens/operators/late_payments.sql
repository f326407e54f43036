-- uses: L
SELECT row_seq, txn_id, vendor_name, days_to_pay FROM L
WHERE payment_status IS DISTINCT FROM 'Not Applicable' AND on_time = 'No'
