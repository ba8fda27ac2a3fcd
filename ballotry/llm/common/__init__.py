"""Shared utilities for corpus operators: Arrow tasks, word arrays, task file I/O and connected components."""
