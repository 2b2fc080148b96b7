"""Data quality: ledger profiling and detail reports that trace each finding to its source."""
