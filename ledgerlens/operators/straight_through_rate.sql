-- uses: ledger_rates
SELECT straight_through_pct FROM ledger_rates
