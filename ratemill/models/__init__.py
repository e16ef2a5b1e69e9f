"""Models fitted to the rate history: forecasts, volatility models, clusters, factors and outlier scores."""
