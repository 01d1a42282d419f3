"""Data sources and sinks: input tables, providers, CSV files, stored tables and the SQL catalog."""
