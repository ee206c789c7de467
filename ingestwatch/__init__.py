"""ingestwatch: monitored JSON ingestion and pipeline telemetry on Spark.

Subpackages:

* ``functions`` - column expressions (time rules, identifiers, levels, casts);
* ``operators`` - DataFrame-to-DataFrame jobs over trip lines, progress reports,
  lifecycle events, application logs and uploaded metric payloads;
* ``sources`` - table and JSON readers, sinks, status records;
* ``plans`` - each job as a function of a session and a folder of tables;
* ``streaming`` - stream sources, streaming jobs and telemetry capture.
"""
