"""Data sources and sinks: landed files, loaded tables and the warehouse."""
