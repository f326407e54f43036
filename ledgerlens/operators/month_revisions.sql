-- uses: L
SELECT year, month, row_number() OVER so_far AS revision, src_file, arrived_at, rows_added, revenue_added, spent_added,
       CAST(sum(revenue_added) OVER so_far AS DECIMAL(28,2)) AS revenue_to_date,
       CAST(sum(spent_added) OVER so_far AS DECIMAL(28,2)) AS spent_to_date
FROM (
    SELECT year, month, src_file, arrived_at, count(*) AS rows_added,
           CAST(sum(coalesce(revenue, 0)) AS DECIMAL(28,2)) AS revenue_added,
           CAST(sum(coalesce(amount_spent, 0)) AS DECIMAL(28,2)) AS spent_added
    FROM L JOIN ledger_files USING (src_file)
    WHERE year IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY year, month ORDER BY arrived_at, src_file)
