"""Generic DataFrame operators: change logs, lookups, windows, versions, checks."""
