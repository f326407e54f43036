-- uses: upcoming_payments
WITH x AS (
    SELECT CAST(count(*) AS BIGINT) AS n,
           coalesce(sum(amount_spent), 0)::DECIMAL(28,2) AS amount,
           string_agg(vendor_name, ', ' ORDER BY row_seq) AS subjects
    FROM upcoming_payments
)
SELECT 'upcoming' AS rule_id, CAST(2 AS INTEGER) AS rule_order, 'warning' AS tier,
       CAST(1 AS INTEGER) AS tier_rank,
       'Invoices due soon' AS title,
       CAST(n AS VARCHAR) || ' within 7 days, total ' || '$' || format('{:,.2f}', amount) || coalesce(': ' || subjects, '') AS detail,
       n, amount, CAST(NULL AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS value2, subjects
FROM x WHERE n > 0
