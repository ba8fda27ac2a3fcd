"""Structured Streaming jobs.

Each ``start_*`` function takes streaming DataFrames, its sinks and a checkpoint location, and returns
the running query. When restarted from the same checkpoint, a job resumes without losing or duplicating rows.
"""
