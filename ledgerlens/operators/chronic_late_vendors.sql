-- uses: vendor_late_stats
SELECT * FROM vendor_late_stats
WHERE n >= 3 AND late_rate >= 0.5
ORDER BY late_rate DESC, vendor_name
