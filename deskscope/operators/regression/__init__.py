"""Linear and logistic regression with confidence intervals, diagnostics and influence measures."""
