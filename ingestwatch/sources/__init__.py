"""Table and JSON readers, sinks and status records."""
