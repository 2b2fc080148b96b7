"""General-purpose operators that stay distributed under key skew."""
