-- uses: L, month_names
SELECT l.month, n.month_name,
       coalesce(sum(l.amount_spent), 0)::DECIMAL(28,2) AS amount_spent
FROM L l LEFT JOIN month_names n ON n.month = l.month
WHERE l.month IS NOT NULL
GROUP BY l.month, n.month_name
