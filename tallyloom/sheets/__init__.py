"""Melt wide sheets into a long-format ledger, validate them, and pivot ledgers back into sheets."""
