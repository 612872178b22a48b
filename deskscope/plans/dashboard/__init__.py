"""Jobs that compute metrics for the support dashboard."""
