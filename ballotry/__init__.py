"""Ballotry: voter sign-ups, votes and election reports as Spark jobs."""

__version__ = "0.1.0"
