"""Next-day closing price forecasts per ticker."""
