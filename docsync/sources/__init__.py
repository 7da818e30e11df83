"""Readers for relational source tables stored in Parquet or a database."""
