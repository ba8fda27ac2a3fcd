"""Storage layer for job results.

Files are written once under a hidden name and committed by an atomic rename. Stored data is never
overwritten, so a job can be killed at any point and safely rerun.
"""
