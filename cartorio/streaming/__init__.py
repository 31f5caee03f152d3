"""Structured Streaming jobs.

Each job processes all available input and returns the table it maintains. When rerun with the
same ``output``, it resumes from its checkpoint.
"""
