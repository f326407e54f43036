-- uses: L
SELECT payment_status, n,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) * 100.0 AS share_pct
FROM (
    SELECT payment_status, CAST(count(*) AS BIGINT) AS n FROM L
    WHERE payment_status IS NOT NULL AND payment_status <> 'Not Applicable'
    GROUP BY payment_status
)
ORDER BY n DESC, payment_status
