-- uses: ledger_rates
SELECT 'diversity_gap' AS rule_id, CAST(9 AS INTEGER) AS rule_order, 'recommendation' AS tier,
       CAST(2 AS INTEGER) AS tier_rank,
       'Diverse-owned share under the floor' AS title,
       format('{:,.1f}', diverse_pct) || '% of vendor spend, floor 30%' AS detail,
       CAST(NULL AS BIGINT) AS n, CAST(NULL AS DECIMAL(28,2)) AS amount,
       diverse_pct AS value, CAST(NULL AS DOUBLE) AS value2, CAST(NULL AS VARCHAR) AS subjects
FROM ledger_rates
WHERE NOT coalesce(diverse_pct >= 40 AND local_pct >= 80, false)
  AND diverse_pct IS NOT NULL AND diverse_pct < 30
