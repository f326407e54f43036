-- uses: ledger_rates
SELECT avg_days FROM ledger_rates
