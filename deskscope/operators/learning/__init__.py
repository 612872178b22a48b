"""Supervised ticket models on MLlib: feature preparation, training and evaluation."""
