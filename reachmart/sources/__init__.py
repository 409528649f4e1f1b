"""Data sources and sinks: source feeds, stored tables and environments."""
