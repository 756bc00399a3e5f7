"""Data quality monitoring reports for the quality log, source feeds and place codes."""
