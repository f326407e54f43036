-- uses: vendor_concentration
SELECT 'concentration' AS rule_id, CAST(7 AS INTEGER) AS rule_order, 'recommendation' AS tier,
       CAST(2 AS INTEGER) AS tier_rank,
       'Largest vendor share' AS title,
       vendor_name || ': ' || format('{:,.1f}', share_pct) || '%' || ' of named-vendor spend' AS detail,
       CAST(NULL AS BIGINT) AS n, CAST(NULL AS DECIMAL(28,2)) AS amount,
       share_pct AS value, CAST(NULL AS DOUBLE) AS value2, vendor_name AS subjects
FROM vendor_concentration
WHERE share_pct > 10
