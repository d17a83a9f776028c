"""Jobs that inspect, migrate and repair stored tables."""
