-- uses: L
SELECT ownership, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE on_time = 'Yes') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0
           AS on_time_pct,
       CAST(count(*) FILTER (WHERE on_time = 'No') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0
           AS late_pct,
       avg(days_to_pay) AS avg_days_to_pay,
       coalesce(sum(amount_spent), 0)::DECIMAL(28,2) AS amount_spent
FROM L
WHERE payment_status IS DISTINCT FROM 'Not Applicable' AND ownership IS NOT NULL
GROUP BY ownership
ORDER BY n DESC, ownership
