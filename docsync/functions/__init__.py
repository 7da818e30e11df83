"""Column expressions: timestamps, delimited lists, JSON values, tokens and stems."""
