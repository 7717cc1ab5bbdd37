"""Structured Streaming jobs that incrementally update stored tables as filings arrive.

Each job keeps its tables and its checkpoint under one directory. When restarted on that directory it resumes
from the checkpoint. Writes are idempotent, so a micro-batch replayed after a failure is not applied twice.
"""
