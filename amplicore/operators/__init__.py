"""DataFrame operators grouped by workflow."""
