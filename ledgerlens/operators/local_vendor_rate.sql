-- uses: ledger_rates
SELECT local_pct FROM ledger_rates
