"""Jobs that serve the dashboard: summaries, charts, tables and current conditions."""
