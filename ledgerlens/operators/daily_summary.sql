-- uses: L
SELECT year, month, day,
       coalesce(sum(revenue), 0)::DECIMAL(28,2) AS revenue,
       coalesce(sum(amount_spent), 0)::DECIMAL(28,2) AS amount_spent,
       arg_max(budget_remaining, row_seq) FILTER (WHERE budget_remaining IS NOT NULL)
           AS budget_remaining
FROM L
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
GROUP BY year, month, day
