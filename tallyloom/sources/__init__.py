"""Readers for input tables, folders of workbooks and mapping files, and manually prepared pandas DataFrames."""
