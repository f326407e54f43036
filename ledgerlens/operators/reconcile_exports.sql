SELECT src_file, t.record_count AS declared_n, coalesce(r.n, 0) AS received_n,
       CAST(t.revenue_total AS DECIMAL(28,2)) AS declared_revenue, coalesce(r.revenue, 0) AS received_revenue,
       CAST(t.spent_total AS DECIMAL(28,2)) AS declared_spent, coalesce(r.spent, 0) AS received_spent,
       CASE WHEN t.record_count IS NULL THEN 'no trailer'
            WHEN r.n IS NULL AND NOT coalesce(f.arrived, false) THEN 'not received'
            WHEN coalesce(r.n, 0) < t.record_count THEN 'records lost'
            WHEN coalesce(r.n, 0) > t.record_count THEN 'records added'
            WHEN t.revenue_total <> coalesce(r.revenue, 0) OR t.spent_total <> coalesce(r.spent, 0) THEN 'amounts differ'
            ELSE 'complete' END AS status
FROM (
    SELECT src_file, count(*) AS n,
           CAST(coalesce(sum(TRY_CAST(revenue AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS revenue,
           CAST(coalesce(sum(TRY_CAST(amount_spent AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS spent
    FROM ledger_rows GROUP BY src_file
) r
FULL JOIN (SELECT DISTINCT src_file, true AS arrived FROM ledger_files) f USING (src_file)
FULL JOIN (
    SELECT src_file, record_count, TRY_CAST(revenue_total AS DECIMAL(18,2)) AS revenue_total,
           TRY_CAST(spent_total AS DECIMAL(18,2)) AS spent_total
    FROM export_trailers
) t USING (src_file)
