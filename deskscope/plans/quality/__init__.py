"""Data quality jobs for the raw exports."""
