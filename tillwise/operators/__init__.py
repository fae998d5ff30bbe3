"""DataFrame-to-DataFrame transformations that never read or write caller-owned paths."""
