-- uses: L
SELECT row_seq, txn_id, vendor_name, amount_spent FROM L
WHERE categorization_status IS DISTINCT FROM 'Not Applicable' AND receipt_attached = 'No'
