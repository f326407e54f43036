-- uses: L
SELECT row_seq, txn_id, txn_date, vendor_name, amount_spent, receipt_attached,
       duplicate_flag, approval_status
FROM L
WHERE categorization_status IS DISTINCT FROM 'Not Applicable'
  AND (receipt_attached = 'No' OR duplicate_flag = 'Yes')
ORDER BY row_seq
