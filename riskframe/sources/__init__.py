"""Reading and writing account tables, CSV feeds, chunked exports and catalog tables."""
