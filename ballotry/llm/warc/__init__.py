"""Web archives (WARC 1.1, ISO 28500) and their capture index."""
