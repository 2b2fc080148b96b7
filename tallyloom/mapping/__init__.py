"""Apply, validate and maintain the account-to-category mapping."""
