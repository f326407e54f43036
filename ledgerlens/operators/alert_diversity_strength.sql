-- uses: ledger_rates
SELECT 'diversity_strength' AS rule_id, CAST(8 AS INTEGER) AS rule_order, 'strength' AS tier,
       CAST(3 AS INTEGER) AS tier_rank,
       'Vendor mix above both targets' AS title,
       'diverse-owned ' || format('{:,.1f}', diverse_pct) || '% of spend, local ' || format('{:,.1f}', local_pct) || '% of transactions' AS detail,
       CAST(NULL AS BIGINT) AS n, CAST(NULL AS DECIMAL(28,2)) AS amount,
       diverse_pct AS value, local_pct AS value2, CAST(NULL AS VARCHAR) AS subjects
FROM ledger_rates
WHERE diverse_pct >= 40 AND local_pct >= 80
