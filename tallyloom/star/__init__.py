"""Star schema for the enriched ledger: one fact table with account, company and date dimensions."""
