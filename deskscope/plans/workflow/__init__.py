"""End-to-end pipeline from the raw export to saved models."""
