-- uses: L, duplicate_candidates, unusual_expenses
SELECT flag, exported, found, count(*) AS n, CAST(sum(coalesce(amount_spent, 0)) AS DECIMAL(28,2)) AS amount_spent
FROM (
    SELECT 'duplicate_flag' AS flag, duplicate_flag AS exported,
           row_seq IN (SELECT row_seq FROM duplicate_candidates) AS found, amount_spent, categorization_status FROM L
    UNION ALL
    SELECT 'anomaly_flag', anomaly_flag, row_seq IN (SELECT row_seq FROM unusual_expenses), amount_spent, categorization_status FROM L
    UNION ALL
    SELECT 'budget_alert', budget_alert, budget_remaining < 0, amount_spent, categorization_status FROM L
    UNION ALL
    SELECT 'on_time', on_time,
           CASE payment_status WHEN 'Paid On Time' THEN true WHEN 'Paid Late' THEN false END, amount_spent, categorization_status
    FROM L
)
WHERE categorization_status IS DISTINCT FROM 'Not Applicable'
GROUP BY flag, exported, found
