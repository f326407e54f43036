-- uses: L
SELECT row_seq, txn_id, txn_date, vendor_name, amount_spent, duplicate_flag,
       count(*) OVER same AS group_n, min(row_seq) OVER same AS first_row_seq
FROM L
WHERE categorization_status IS DISTINCT FROM 'Not Applicable' AND vendor_name <> 'Not Applicable'
  AND amount_spent IS NOT NULL AND txn_date IS NOT NULL
WINDOW same AS (PARTITION BY vendor_name, amount_spent, txn_date)
QUALIFY count(*) OVER same > 1
