"""Statistical models of prices: similarity, factors, segments, forecasts and anomalies."""
