"""Data sources and sinks: source tables, landed files, archives and output tables."""
