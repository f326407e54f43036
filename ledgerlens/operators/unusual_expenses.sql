-- uses: L
SELECT row_seq, txn_id, txn_date, vendor_name, spending_category, amount_spent,
       exp(m) AS usual_amount, (x - m) / (1.4826 * d) AS score, anomaly_flag
FROM (
    SELECT *, median(abs(x - m)) OVER (PARTITION BY spending_category) AS d
    FROM (
        SELECT *, median(x) OVER (PARTITION BY spending_category) AS m
        FROM (
            SELECT *, ln(CAST(amount_spent AS DOUBLE)) AS x
            FROM L
            WHERE categorization_status IS DISTINCT FROM 'Not Applicable' AND amount_spent > 0
        )
    )
)
WHERE d > 0 AND (x - m) / (1.4826 * d) > 3
