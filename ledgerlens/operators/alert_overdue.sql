-- uses: overdue_invoices
WITH x AS (
    SELECT CAST(count(*) AS BIGINT) AS n,
           coalesce(sum(amount_spent), 0)::DECIMAL(28,2) AS amount
    FROM overdue_invoices
)
SELECT 'overdue' AS rule_id, CAST(1 AS INTEGER) AS rule_order, 'critical' AS tier,
       CAST(0 AS INTEGER) AS tier_rank,
       'Past-due invoices' AS title,
       CAST(n AS VARCHAR) || ' pending, total ' || '$' || format('{:,.2f}', amount) AS detail,
       n, amount, CAST(NULL AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS value2,
       CAST(NULL AS VARCHAR) AS subjects
FROM x WHERE n > 0
