"""Jobs that estimate the causal effects of proactive calls, the fast lane and the tool rollout."""
