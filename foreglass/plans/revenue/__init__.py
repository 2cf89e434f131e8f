"""Daily revenue per shop: time series preparation, diagnostics and forecasting."""
