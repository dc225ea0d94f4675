"""Column expressions: text parsing, weather-series handling, calendar labels, statistics."""
