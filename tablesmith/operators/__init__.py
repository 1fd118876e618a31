"""operators of tablesmith."""
