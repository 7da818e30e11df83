"""Index specifications and the runners that load them."""
