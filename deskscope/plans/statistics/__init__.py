"""Descriptive statistics and hypothesis testing jobs for ticket measures."""
