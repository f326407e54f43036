-- uses: L
SELECT year, month, max(day) AS max_day FROM L
WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY year, month
