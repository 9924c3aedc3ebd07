"""Data sources and sinks: input tables, log files, log formats and output tables."""
