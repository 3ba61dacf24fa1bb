"""Order book and trade features, and forecasts of realized volatility."""
