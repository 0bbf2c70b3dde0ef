"""Combine weather, country and IP API responses into a flat table of hourly forecasts."""
