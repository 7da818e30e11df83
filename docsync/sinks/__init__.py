"""Document sinks: Parquet targets, bulk files and search servers."""
