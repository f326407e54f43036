-- uses: L
SELECT vendor_name,
       CAST(coalesce(sum(amt) FILTER (WHERE age <= 0), 0) AS DECIMAL(28,2)) AS not_due,
       CAST(coalesce(sum(amt) FILTER (WHERE age > 0 AND age <= 30), 0) AS DECIMAL(28,2)) AS due_1_30,
       CAST(coalesce(sum(amt) FILTER (WHERE age > 30 AND age <= 60), 0) AS DECIMAL(28,2)) AS due_31_60,
       CAST(coalesce(sum(amt) FILTER (WHERE age > 60 AND age <= 90), 0) AS DECIMAL(28,2)) AS due_61_90,
       CAST(coalesce(sum(amt) FILTER (WHERE age > 90), 0) AS DECIMAL(28,2)) AS due_over_90,
       CAST(coalesce(sum(amt) FILTER (WHERE due_date IS NULL), 0) AS DECIMAL(28,2)) AS no_due_date,
       CAST(sum(amt) AS DECIMAL(28,2)) AS owed, count(*) AS invoices_n, min(due_date) AS oldest_due
FROM (
    SELECT vendor_name, due_date, coalesce(amount_spent, 0) AS amt, (SELECT max(txn_date) FROM L) - due_date AS age
    FROM L WHERE payment_status = 'Pending'
)
GROUP BY vendor_name
