"""Company ownership hierarchies, reporting groups and name matching against the company register."""
