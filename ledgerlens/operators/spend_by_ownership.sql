-- uses: L
SELECT ownership, amount_spent,
       CAST(amount_spent AS DOUBLE)
           / NULLIF(CAST(sum(amount_spent) OVER () AS DOUBLE), 0) * 100.0 AS share_pct
FROM (
    SELECT ownership, coalesce(sum(amount_spent), 0)::DECIMAL(28,2) AS amount_spent FROM L
    WHERE ownership IS NOT NULL AND ownership <> 'Not Applicable'
    GROUP BY ownership
)
