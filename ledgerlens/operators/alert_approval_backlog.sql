-- uses: pending_approvals
WITH x AS (
    SELECT CAST(count(*) AS BIGINT) AS n,
           coalesce(sum(amount_spent), 0)::DECIMAL(28,2) AS amount,
           (SELECT string_agg(approver, ', ' ORDER BY first_seq)
            FROM (SELECT approver, min(row_seq) AS first_seq FROM pending_approvals
                  WHERE approver IS NOT NULL GROUP BY approver)) AS subjects
    FROM pending_approvals
)
SELECT 'approval_backlog' AS rule_id, CAST(4 AS INTEGER) AS rule_order, 'warning' AS tier,
       CAST(1 AS INTEGER) AS tier_rank,
       'Approvals open' AS title,
       CAST(n AS VARCHAR) || ' expenses, total ' || '$' || format('{:,.2f}', amount) || coalesce(': ' || subjects, '') AS detail,
       n, amount, CAST(NULL AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS value2, subjects
FROM x WHERE n > 0
