"""Writers for catalog tables, files with data-driven paths, and scratch storage."""
