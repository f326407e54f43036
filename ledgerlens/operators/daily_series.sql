-- uses: daily_summary
SELECT year, month, day, 'revenue' AS series, revenue AS amount FROM daily_summary
UNION ALL
SELECT year, month, day, 'amount_spent' AS series, amount_spent AS amount FROM daily_summary
