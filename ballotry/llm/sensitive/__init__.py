"""Detect and redact secrets and PII using a rule-based baseline supplemented by trained models."""
