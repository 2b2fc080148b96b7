"""Models trained on the ledgers: categories, sheet layouts, forecasts, peer groups and anomalies."""
