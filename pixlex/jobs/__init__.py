"""Job entry points that validate their paths, write their results and return the written data."""
