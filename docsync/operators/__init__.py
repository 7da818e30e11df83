"""DataFrame operators that depend on column names and models, but not on tables or paths."""
