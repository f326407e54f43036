-- uses: L
SELECT e.spending_category, o.obstacle, count(*) AS n,
       CAST(sum(coalesce(e.amount_spent, 0)) AS DECIMAL(28,2)) AS amount_spent,
       count(*) FILTER (WHERE e.obstacles = 1) AS sole_n,
       100.0 * count(*) FILTER (WHERE e.obstacles = 1) / any_value(e.expenses) AS gain_pct
FROM (
    SELECT *, a::INT + b::INT + d::INT + p::INT AS obstacles, count(*) OVER (PARTITION BY spending_category) AS expenses
    FROM (
        SELECT spending_category, amount_spent,
               anomaly_flag IS DISTINCT FROM 'No' AS a, budget_alert IS DISTINCT FROM 'No' AS b,
               duplicate_flag IS DISTINCT FROM 'No' AS d, approval_status IS NOT DISTINCT FROM 'Pending Review' AS p
        FROM L
        WHERE categorization_status IS DISTINCT FROM 'Not Applicable'
    )
) e
JOIN (VALUES ('anomaly'), ('budget'), ('duplicate'), ('approval')) o(obstacle)
  ON CASE o.obstacle WHEN 'anomaly' THEN e.a WHEN 'budget' THEN e.b WHEN 'duplicate' THEN e.d ELSE e.p END
GROUP BY e.spending_category, o.obstacle
