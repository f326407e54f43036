-- uses: L
SELECT row_seq, txn_id, approver, amount_spent FROM L
WHERE categorization_status IS DISTINCT FROM 'Not Applicable'
  AND approval_status = 'Pending Review'
