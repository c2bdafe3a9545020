"""Fitting, scoring and evaluating forecast models for all stations at once."""
