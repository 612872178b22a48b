"""Jobs that plan and analyze A/B tests."""
