"""Data sources and sinks: the landing area, raw tables, stored tables and connectors."""
