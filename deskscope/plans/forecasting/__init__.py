"""Jobs that analyze and forecast daily time series."""
