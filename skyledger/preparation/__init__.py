"""Prepare raw stages for analysis: cleaning, sampling and deduplicating to the latest filing."""
