"""Data quality and integrity audits for the store and its votes."""
