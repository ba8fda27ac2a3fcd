"""Substring deduplication: remove passages that already appear in earlier documents."""
