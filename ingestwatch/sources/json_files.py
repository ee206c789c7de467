"""Batch readers of JSON files.

JSON-lines folders are read with an inferred schema, or with a declared
one to skip the inference pass over the data; metric payloads written as
one multi-line JSON array per file are read with ``multi_line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
              multi_line: bool = False) -> DataFrame:
    """Read a folder (or file) of JSON; infer the schema unless one is given.

    Inference reads the data once more, so a job that runs repeatedly
    should pass the stored schema instead.
    """
    reader = spark.read.option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def inferred_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema Spark infers from every record under ``path``."""
    return spark.read.option("samplingRatio", "1.0").json(path).schema
