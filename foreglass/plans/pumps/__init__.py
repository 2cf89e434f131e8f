"""Pump sensor pipelines: log auditing, cleaning and day-ahead failure prediction."""
