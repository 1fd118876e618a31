"""plans of tablesmith."""
