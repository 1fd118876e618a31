"""streaming of tablesmith."""
