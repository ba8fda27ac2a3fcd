"""Ingestion of person service documents into messages, candidates, voters and votes."""
