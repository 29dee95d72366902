"""Multi-series forecasting: a single job fits one model per series and returns a model table.

Only per-series fitting runs in Python. Forecasts are Spark expressions over the model table.
"""
