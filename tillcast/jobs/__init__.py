"""Batch jobs that write their results.

Jobs that overwrite or update their output are idempotent.
All others, including initial loads, fail if the output already exists.
"""
