"""Audit and clean hospital records, and predict patient readmission risk."""
