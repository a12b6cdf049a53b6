"""Data sources and sinks: input tables, CSV files, message streams and stored tables."""
