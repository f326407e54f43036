-- uses: ledger_rates
SELECT diverse_pct FROM ledger_rates
