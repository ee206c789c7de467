"""DataFrame-to-DataFrame jobs over trip lines, telemetry, logs and uploads."""
