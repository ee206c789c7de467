"""Stream sources, streaming jobs and telemetry capture."""
