-- uses: ledger_rates
SELECT vendors_n AS n FROM ledger_rates
