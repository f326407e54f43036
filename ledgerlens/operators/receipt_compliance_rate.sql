-- uses: ledger_rates
SELECT receipt_pct FROM ledger_rates
