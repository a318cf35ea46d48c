"""Estimation and forecasting models trained on the availability history."""
