"""Batch jobs that repair, merge and reorganise the data written by the streaming job."""
