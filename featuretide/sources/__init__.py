"""Data sources and sinks: input tables, message logs and output tables."""
