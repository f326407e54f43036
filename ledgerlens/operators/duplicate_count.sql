-- uses: ledger_rates
SELECT duplicate_n AS n FROM ledger_rates
