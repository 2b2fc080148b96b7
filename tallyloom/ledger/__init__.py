"""Load, reload, repair and reconcile the enriched ledger table."""
