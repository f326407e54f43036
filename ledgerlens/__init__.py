"""Ledger analytics on Spark.

Typed ingestion of raw transaction-ledger exports, dashboard figures, vendor
fairness statistics, back-office automation rates, a ranked alert feed and a
graded compliance scorecard, all as lazy DataFrame functions.
"""

__version__ = "0.1.0"
