-- uses: ledger_rates
SELECT as_of, diverse_pct, local_pct, on_time_pct, avg_days AS avg_days_late, review_n,
       vendors_n, auto_approved_pct, straight_through_pct, receipt_pct, duplicate_n
FROM ledger_rates
