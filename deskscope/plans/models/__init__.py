"""Jobs that train, save and apply the ticket models."""
