"""Grouped time series operators: resampling, trend, seasonality, anomaly detection and forecasting."""
