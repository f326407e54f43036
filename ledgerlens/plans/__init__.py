"""Composed jobs: the dashboard KPIs, ingestion, the compliance report and
one entry point per query, each taking a session and a data folder."""
