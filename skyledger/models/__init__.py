"""Forecasting, imputation and scoring models trained on flight stages.

Models are fitted on aggregates and applied as column expressions. Only their few coefficients are
collected to the driver.
"""
