-- uses: L
SELECT row_seq,
       categorization_status IS DISTINCT FROM 'Not Applicable' AS is_expense,
       payment_status IS DISTINCT FROM 'Not Applicable' AS is_payment,
       vendor_name IS DISTINCT FROM 'Not Applicable' AS is_vendor,
       ownership IS DISTINCT FROM 'Not Applicable' AS is_ownership,
       vendor_name IS DISTINCT FROM 'Not Applicable'
           AND ownership IS DISTINCT FROM 'Not Applicable'
           AND ownership IS DISTINCT FROM 'Not Disclosed' AS is_diverse,
       categorization_status IS DISTINCT FROM 'Not Applicable'
           AND receipt_attached IS DISTINCT FROM 'Not Applicable' AS is_receipt
FROM L
