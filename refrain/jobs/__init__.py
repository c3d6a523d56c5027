"""Batch jobs that run operators, quarantine rejected input and write the results."""
