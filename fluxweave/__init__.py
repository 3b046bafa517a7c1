"""Ensemble forecasting and forecast evaluation of daily carbon flux, on Spark."""
