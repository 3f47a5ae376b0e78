"""Weather analytics: reports, time series, robust statistics and lightweight models."""
