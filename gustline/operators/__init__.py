"""Reusable DataFrame operators for features, models and jobs."""
