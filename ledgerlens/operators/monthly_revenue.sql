-- uses: L, month_names
SELECT l.year, l.month, n.month_name,
       coalesce(sum(l.revenue), 0)::DECIMAL(28,2) AS revenue
FROM L l LEFT JOIN month_names n ON n.month = l.month
WHERE l.year IS NOT NULL AND l.month IS NOT NULL
GROUP BY l.year, l.month, n.month_name
