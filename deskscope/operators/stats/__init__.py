"""Descriptive statistics, hypothesis tests and regression, computed in closed form from aggregated sums or ranks."""
