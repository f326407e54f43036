-- uses: ledger_rates
SELECT auto_approved_pct FROM ledger_rates
