"""jobs of tablesmith."""
