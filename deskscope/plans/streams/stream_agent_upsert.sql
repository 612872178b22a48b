SELECT * FROM {view_agent_performance}
