"""Trial-balance analytics on Spark: load wide workbooks into a ledger and a star schema, with data quality checks."""
