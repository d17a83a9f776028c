"""Jobs that compute long-term wind, wave and temperature statistics."""
