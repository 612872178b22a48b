"""Regression analysis jobs for customer satisfaction (CSAT)."""
