"""Fitting, applying and backtesting forecast models, one model per series."""
