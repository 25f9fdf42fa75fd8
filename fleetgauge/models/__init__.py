"""Models fitted to fleet telemetry: baselines, usage profiles, forecasts and risk scores."""
