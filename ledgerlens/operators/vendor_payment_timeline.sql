-- uses: L
SELECT vendor_name, year, month, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE on_time = 'Yes') AS BIGINT) AS on_time_n,
       CAST(count(*) FILTER (WHERE on_time = 'No') AS BIGINT) AS late_n,
       CAST(count(*) FILTER (WHERE payment_status = 'Pending') AS BIGINT) AS pending_n,
       CAST(count(*) FILTER (WHERE on_time = 'No') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0
           AS late_pct
FROM L
WHERE payment_status IS DISTINCT FROM 'Not Applicable' AND vendor_name IS NOT NULL
  AND year IS NOT NULL AND month IS NOT NULL
GROUP BY vendor_name, year, month
