-- uses: L
SELECT approval_status, n,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) * 100.0 AS share_pct
FROM (
    SELECT approval_status, CAST(count(*) AS BIGINT) AS n FROM L
    WHERE categorization_status IS DISTINCT FROM 'Not Applicable' AND approval_status IS NOT NULL
    GROUP BY approval_status
)
ORDER BY n DESC, approval_status
