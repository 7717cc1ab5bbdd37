"""Traffic analyses. Functions expect the clean stages table unless documented otherwise.

Codes are compared exactly as filed, and rows are not deduplicated.
"""
