"""Fitted baselines, usage profiles, forecasts and risk scores."""
