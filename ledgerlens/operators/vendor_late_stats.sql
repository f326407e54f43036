-- uses: L
SELECT vendor_name,
       CAST(count(*) FILTER (WHERE on_time = 'No') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS late_rate,
       CAST(count(on_time) AS BIGINT) AS n
FROM L
WHERE payment_status IS DISTINCT FROM 'Not Applicable' AND vendor_name IS NOT NULL
GROUP BY vendor_name
