"""Jobs that report on the experiment registry and its metric log."""
