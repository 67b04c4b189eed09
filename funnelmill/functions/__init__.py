"""Column expressions for timestamps, funnel rules and event list serialization."""
