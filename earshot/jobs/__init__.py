"""Batch jobs that take input DataFrames and write to target locations.

An interrupted job is safe to rerun. Most jobs return the rows they wrote, read back from the
target.
"""
