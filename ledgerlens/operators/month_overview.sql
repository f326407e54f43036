-- uses: day_over_day, current_period
SELECT d.* FROM day_over_day d
JOIN current_period p ON d.year = p.year AND d.month = p.month
