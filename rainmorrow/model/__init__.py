"""Forecast model components, with their fitting, inference and persistence."""
