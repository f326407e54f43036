-- uses: missing_receipts
WITH x AS (
    SELECT CAST(count(*) AS BIGINT) AS n,
           coalesce(sum(amount_spent), 0)::DECIMAL(28,2) AS amount
    FROM missing_receipts
)
SELECT 'missing_receipts' AS rule_id, CAST(3 AS INTEGER) AS rule_order,
       CASE WHEN amount > 10000 THEN 'critical' ELSE 'warning' END AS tier,
       CAST(CASE WHEN amount > 10000 THEN 0 ELSE 1 END AS INTEGER) AS tier_rank,
       'Receipts missing' AS title,
       CAST(n AS VARCHAR) || ' expenses, total ' || '$' || format('{:,.2f}', amount) AS detail,
       n, amount, CAST(NULL AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS value2,
       CAST(NULL AS VARCHAR) AS subjects
FROM x WHERE n > 0
