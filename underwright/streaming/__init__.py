"""Structured Streaming jobs.

Each job reads new files from a table in the data folder and updates its own tables in ``output``.
By default, a job processes the available data and returns; with ``follow`` it keeps running. When restarted with the
same ``output``, it resumes from the checkpoint there without losing or duplicating rows.
"""
