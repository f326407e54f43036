"""Ledger operators: each takes the typed ledger and returns a DataFrame.

* ``scopes``     -- the sub-populations rates are computed over
* ``calendar``   -- as-of date, current period, months present
* ``listings``   -- row listings (overdue, upcoming, receipts, reviews, ...)
* ``finance``    -- daily and monthly roll-ups, day-over-day, budget pace
* ``vendors``    -- payment reliability, concentration, diversity, locality
* ``backoffice`` -- automation rates and breakdowns over expenses
* ``alerts``     -- the nine rules, the ranked feed, tier counts
* ``alert_parts`` -- alert figures per export file; past states and the digest
* ``unusual``    -- amounts unusual for their category, and the flag audit
* ``procurement`` -- payables, the vendor master, the set-aside statement
* ``arrivals``   -- what each export file brought, and its control figures
* ``scorecard``  -- the graded four-metric compliance scorecard

Each query's reference statement (DuckDB SQL) sits beside these modules as
``<query>.sql``; ``ledgerlens.reference_sql`` assembles them.
"""
