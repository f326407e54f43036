-- uses: chronic_late_vendors
WITH x AS (
    SELECT CAST(count(*) AS BIGINT) AS n,
           string_agg(vendor_name || ' ('
                      || CAST(CAST(round_even(late_rate * 100.0, 0) AS BIGINT) AS VARCHAR)
                      || '% late)', ', ' ORDER BY late_rate DESC, vendor_name) AS subjects
    FROM chronic_late_vendors
)
SELECT 'chronic_late' AS rule_id, CAST(6 AS INTEGER) AS rule_order, 'warning' AS tier,
       CAST(1 AS INTEGER) AS tier_rank,
       'Vendors usually paid late' AS title,
       CAST(n AS VARCHAR) || ' in all: ' || subjects AS detail,
       n, CAST(NULL AS DECIMAL(28,2)) AS amount, CAST(NULL AS DOUBLE) AS value,
       CAST(NULL AS DOUBLE) AS value2, subjects
FROM x WHERE n > 0
