"""Structured Streaming loaders.

Each takes a streaming DataFrame from any source and returns a started query. Results are
unaffected by arrival order, micro-batch boundaries, duplicate rows and restarts.
"""
