-- uses: ledger_rates
SELECT on_time_pct FROM ledger_rates
