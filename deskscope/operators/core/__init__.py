"""Skew-resistant core operators: ordering, exact percentiles, joins on hot keys and linear models."""
