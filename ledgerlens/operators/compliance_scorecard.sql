-- uses: ledger_rates
WITH v AS (
    SELECT 1 AS k, on_time_pct AS value FROM ledger_rates
    UNION ALL SELECT 2, receipt_pct FROM ledger_rates
    UNION ALL SELECT 3, local_pct FROM ledger_rates
    UNION ALL SELECT 4, diverse_pct FROM ledger_rates
)
SELECT CAST(f.metric_order AS INTEGER) AS metric_order, f.metric, v.value,
       CASE WHEN v.value IS NULL THEN NULL ELSE format('{:,.1f}', v.value) || '%' END AS display,
       CAST(f.pass_at AS DOUBLE) AS pass_at, CAST(f.review_at AS DOUBLE) AS review_at,
       CASE WHEN v.value IS NULL THEN 'FAIL'
            WHEN v.value >= f.pass_at THEN 'PASS'
            WHEN v.value >= f.review_at THEN 'REVIEW'
            ELSE 'FAIL' END AS status
FROM scorecard_floors f LEFT JOIN v ON v.k = f.metric_order
ORDER BY f.metric_order
