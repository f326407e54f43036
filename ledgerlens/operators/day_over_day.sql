-- uses: daily_summary
SELECT d.*,
       CAST(d.revenue - p.revenue AS DECIMAL(28,2)) AS revenue_delta,
       CAST(d.amount_spent - p.amount_spent AS DECIMAL(28,2)) AS spent_delta,
       CAST(d.budget_remaining - p.budget_remaining AS DECIMAL(18,2)) AS budget_delta
FROM daily_summary d
LEFT JOIN daily_summary p
  ON p.year = d.year AND p.month = d.month AND p.day = d.day - 1
