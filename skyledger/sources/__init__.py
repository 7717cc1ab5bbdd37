"""Readers for raw files and tables, and crash-safe table storage."""
