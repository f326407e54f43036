"""Keeping the typed ledger and the alert feed current as exports arrive."""

__all__ = []
