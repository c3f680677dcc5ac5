"""Named queries and whole jobs over a folder of landed tables."""
