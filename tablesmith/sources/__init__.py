"""sources of tablesmith."""
