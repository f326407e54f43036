-- uses: L, month_names
WITH m AS (
    SELECT year, month,
           arg_min(monthly_budget, row_seq) FILTER (WHERE monthly_budget IS NOT NULL) AS budget,
           coalesce(sum(amount_spent), 0)::DECIMAL(28,2) AS spent,
           arg_max(budget_remaining, row_seq) FILTER (WHERE budget_remaining IS NOT NULL)
               AS closing_balance
    FROM L
    WHERE year IS NOT NULL AND month IS NOT NULL
    GROUP BY year, month
)
SELECT m.year, m.month, n.month_name, CAST(m.budget AS DECIMAL(18,2)) AS budget, m.spent,
       CAST(m.budget - m.spent AS DECIMAL(28,2)) AS variance,
       CAST(m.budget - m.spent AS DOUBLE) / NULLIF(CAST(m.budget AS DOUBLE), 0) * 100.0
           AS variance_pct,
       CAST(m.closing_balance AS DECIMAL(18,2)) AS closing_balance
FROM m LEFT JOIN month_names n ON n.month = m.month
