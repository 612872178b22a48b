"""Operators that clean ticket tables and aggregate them into marts, summaries and dashboard metrics."""
