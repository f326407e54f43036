-- uses: L, current_period
WITH rows AS (
    SELECT l.* FROM L l JOIN current_period p ON l.year = p.year AND l.month = p.month
), agg AS (
    SELECT max(day) AS days_elapsed,
           coalesce(sum(amount_spent), 0)::DECIMAL(28,2) AS spent,
           (SELECT monthly_budget FROM rows ORDER BY row_seq LIMIT 1) AS budget
    FROM rows
)
SELECT p.year, p.month, CAST(a.days_elapsed AS INTEGER) AS days_elapsed,
       CAST(day(last_day(make_date(p.year, p.month, 1))) AS INTEGER) AS days_in_month,
       a.budget::DECIMAL(18,2) AS budget, a.spent,
       CASE WHEN a.days_elapsed IS NULL OR a.days_elapsed = 0 THEN 0.0
            ELSE CAST(a.spent AS DOUBLE) / a.days_elapsed
                 * day(last_day(make_date(p.year, p.month, 1))) END AS projected
FROM current_period p, agg a
