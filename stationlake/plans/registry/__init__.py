"""Jobs that maintain and query the station registry."""
