"""Reading, declaring, writing and maintaining tables."""
