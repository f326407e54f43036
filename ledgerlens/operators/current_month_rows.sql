-- uses: L, current_period
SELECT row_seq, l.year, l.month, day, amount_spent, monthly_budget
FROM L l JOIN current_period p ON l.year = p.year AND l.month = p.month
