-- uses: L, month_names
SELECT DISTINCT l.year, l.month, n.month_name
FROM L l LEFT JOIN month_names n ON n.month = l.month
WHERE l.year IS NOT NULL AND l.month IS NOT NULL
ORDER BY 1, 2
