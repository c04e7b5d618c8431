"""Models and forecasts that take and return DataFrames.

Per-restaurant and per-franchise parameters stay in DataFrames and are applied with joins. Only
coefficients shared by all restaurants are collected to the driver.
"""
