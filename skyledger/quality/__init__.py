"""Data quality checks that surface problems in the filings before downstream use."""
