"""End-to-end jobs that build and update the stored tables. All are safe to rerun after an interruption."""
