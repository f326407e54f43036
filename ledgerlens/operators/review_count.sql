-- uses: ledger_rates
SELECT review_n AS n FROM ledger_rates
