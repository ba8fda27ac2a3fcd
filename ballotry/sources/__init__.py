"""Data sources: table directories, topics, landed API responses and replays of stored tables."""
