-- uses: L, vendor_keys
-- Every kind of white space counts, no-break spaces included.
SELECT k.vendor_key, n.v AS vendor_name, n.c AS spellings_n, o.v AS ownership, coalesce(o.c, 0) AS ownerships_n,
       l.v AS local_vendor, coalesce(l.c, 0) AS localities_n, k.transactions, k.amount_spent
FROM (
    SELECT vendor_key, count(*) AS transactions, CAST(sum(coalesce(amount_spent, 0)) AS DECIMAL(28,2)) AS amount_spent
    FROM vendor_keys GROUP BY vendor_key
) k
JOIN (
    SELECT vendor_key, first(vendor_name ORDER BY n DESC, vendor_name) AS v, count(*) AS c
    FROM (SELECT vendor_key, vendor_name, count(*) AS n FROM vendor_keys GROUP BY ALL) GROUP BY vendor_key
) n ON n.vendor_key = k.vendor_key
LEFT JOIN (
    SELECT vendor_key, first(ownership ORDER BY n DESC, ownership) AS v, count(*) AS c
    FROM (SELECT vendor_key, ownership, count(*) AS n FROM vendor_keys WHERE ownership <> 'Not Applicable' GROUP BY ALL) GROUP BY vendor_key
) o ON o.vendor_key = k.vendor_key
LEFT JOIN (
    SELECT vendor_key, first(local_vendor ORDER BY n DESC, local_vendor) AS v, count(*) AS c
    FROM (SELECT vendor_key, local_vendor, count(*) AS n FROM vendor_keys WHERE local_vendor <> 'Not Applicable' GROUP BY ALL) GROUP BY vendor_key
) l ON l.vendor_key = k.vendor_key
