"""Batch jobs that read inputs, write outputs and report their results.

An input is a DataFrame of string columns or a path to CSV with a header row. Every job is
idempotent, so rerunning it after an interruption produces the same result.
"""
