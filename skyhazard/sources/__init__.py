"""Data sources and sinks: tables, topics and the shared working directory."""
