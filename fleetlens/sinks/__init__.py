"""Writers for small report results."""
