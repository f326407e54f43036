-- uses: L, active_alerts
SELECT current_date AS report_date,
       'Compliance Report · ' || strftime(current_date, '%B %d, %Y') AS report_title,
       (SELECT max(txn_date) FROM L) AS as_of,
       (SELECT CAST(count(*) AS BIGINT) FROM L WHERE review_required = 'Yes') AS flagged_n,
       (SELECT CAST(count(*) AS BIGINT) FROM active_alerts) AS alerts_n
