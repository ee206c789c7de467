"""Rate streams measured in the same pass as their output.

The built-in ``rate`` source emits ``(timestamp, value)`` rows at a set
rate; ``rate-micro-batch`` emits a fixed number of rows per micro-batch,
which makes batches repeatable.  ``observe`` publishes the row count and
mean value of every micro-batch under one name without a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

METRIC = "metric"


def rate_stream(spark: SparkSession, rows_per_second: int | None = None,
                rows_per_batch: int | None = None) -> DataFrame:
    """A stream of counter rows, by time (``rows_per_second``) or per batch."""
    if rows_per_batch is not None:
        return (spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", str(rows_per_batch)).load())
    return spark.readStream.format("rate").option("rowsPerSecond",
                                                   str(rows_per_second or 1)).load()


def observe_values(df: DataFrame, name: str = METRIC, column: str = "value") -> DataFrame:
    """Publish ``cnt`` and ``avg_value`` of each micro-batch; rows pass unchanged."""
    return df.observe(name, F.count(F.lit(1)).alias("cnt"),
                      F.avg(F.col(column)).alias("avg_value"))


def start_sink(df: DataFrame, fmt: str = "console", query_name: str | None = None,
               path: str | None = None, checkpoint: str | None = None,
               available_now: bool = False, output_mode: str = "append"):
    """Start writing a stream to the console, an in-memory table or a table folder."""
    writer = df.writeStream.format(fmt).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if path:
        writer = writer.option("path", path)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
