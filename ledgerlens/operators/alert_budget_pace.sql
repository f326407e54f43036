-- uses: budget_pace, month_names
SELECT 'budget_pace' AS rule_id, CAST(5 AS INTEGER) AS rule_order, 'critical' AS tier,
       CAST(0 AS INTEGER) AS tier_rank,
       'Month heading over budget' AS title,
       m.month_name || ': ' || '$' || format('{:,.2f}', b.projected) || ' projected, ' || '$' || format('{:,.2f}', b.budget) || ' budgeted' AS detail,
       CAST(NULL AS BIGINT) AS n, CAST(b.budget AS DECIMAL(28,2)) AS amount,
       b.projected AS value, CAST(NULL AS DOUBLE) AS value2, m.month_name AS subjects
FROM budget_pace b LEFT JOIN month_names m ON m.month = b.month
WHERE b.budget IS NOT NULL AND b.projected > CAST(b.budget AS DOUBLE)
