"""Landed trip files: parsing JSON lines, quarantine, dedup and quality reports.

Trip files land as JSON-lines text; ``trip_lines`` holds one row per line
with its file name, the file's modification time and the line number.  A
line loads when it is one JSON object.  Each declared trip field is taken
by exact key; a missing key, a JSON null or a value of the wrong JSON type
(a number written as a string, say) is null in that column only, thanks to
Spark's partial JSON results.  Pickup and dropoff texts become timestamps
under one rule ('yyyy-MM-dd HH:mm:ss' or with 'T', optional fraction of up
to six digits); anything else is null, or a failure in strict mode.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestwatch.functions.time import hour_start, parse_trip_time, seconds_between

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

DEVICE_TYPE = T.StructType([T.StructField("meter_id", T.StringType()),
                            T.StructField("firmware", T.StringType())])

#: Declared trip fields with the type they are read as (timestamps as text).
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("trip_id", T.LongType()),
    ("VendorID", T.LongType()),
    (PICKUP, T.StringType()),
    (DROPOFF, T.StringType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("device", DEVICE_TYPE),
]
TRIP_FIELD_NAMES = [name for name, _ in TRIP_FIELDS]
TRIP_TEXT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TRIP_FIELDS])

#: Top-level fields the first trip files carry; later files may add more.
BASE_FIELDS = TRIP_FIELD_NAMES[:15]

#: Columns of a loaded trip row, in order.
TRIP_COLUMNS = ["file_name", "line_number"] + TRIP_FIELD_NAMES


def is_blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


#: Key of the mark that follows a framed text.
END = "_end"
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def framed(text: Column) -> Column:
    """``text`` as the first element of a JSON array whose second holds a mark made from the text.

    The parser stops after the first complete value, so it would read past
    anything that follows.  In the frame it meets the mark, as the second and
    last element, only if the text is exactly one JSON value.
    """
    return F.concat(F.lit("["), text, F.lit(f',{{"{END}":'), F.xxhash64(text).cast("string"), F.lit("}]"))


def frame_holds(parsed: Column, end: Column, text: Column) -> Column:
    """Whether a parsed frame shows ``text`` to be one JSON value; ``end`` is the mark that was read."""
    return F.coalesce((F.size(parsed) == 2) & (end == F.xxhash64(text)), F.lit(False))


def text_of(value: Column) -> Column:
    """The text of a JSON string, read as a variant; null for any other kind."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def parse_once(df: DataFrame) -> DataFrame:
    """Keep later filters above the parse, so each line is parsed once.

    Catalyst pushes a filter below the projection that parses a line and
    substitutes the parse into every reference, which parses the line
    again for each field the filter reads.  A generator over a one-element
    array is a boundary filters referring to its output cannot cross.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _line_schema(known: list[str]) -> T.ArrayType:
    """Declared fields; texts and fields outside ``known`` are read as variants, which keep their kind."""
    def read_as(kind: T.DataType) -> T.DataType:
        if isinstance(kind, T.StructType):
            return T.StructType([T.StructField(f.name, read_as(f.dataType)) for f in kind.fields])
        return T.VariantType() if kind == T.StringType() else kind

    fields = [T.StructField(name, read_as(kind) if name in known else T.VariantType()) for name, kind in TRIP_FIELDS]
    return T.ArrayType(T.StructType([*fields, T.StructField(END, T.LongType())]))


def _value(read: Column, kind: T.DataType) -> Column:
    """A field's value from what was read of it: a text of another JSON kind is null."""
    if isinstance(kind, T.StructType):
        return F.when(read.isNotNull(), F.struct(*[_value(read[f.name], f.dataType).alias(f.name) for f in kind.fields]))
    return text_of(read) if kind == T.StringType() else read


def classify_lines(lines: DataFrame, only_loaded: bool = False, known: list[str] | None = None) -> DataFrame:
    """Add ``blank``, ``loaded``, ``new_fields`` and the parsed struct ``_t`` to each line.

    Each line is parsed once.  It loads if it is exactly one JSON object.
    ``_t`` holds the fields of ``known`` (all declared ones by default), and
    ``new_fields`` names the other declared fields that the line carries.
    With ``only_loaded`` all other lines are dropped.
    """
    known = TRIP_FIELD_NAMES if known is None else known
    line, parsed = F.col("line"), F.col("_p")
    first = F.get(parsed, F.lit(0))
    marked = parse_once(lines.withColumn("blank", is_blank(line)).withColumn(
        "_p", F.from_json(framed(line), _line_schema(known), JSON_OPTIONS)))
    loaded = ~F.col("blank") & first.isNotNull() & frame_holds(parsed, F.get(parsed, F.lit(1))[END], line)
    marked = marked.withColumn("loaded", F.coalesce(loaded, F.lit(False)))
    if only_loaded:
        marked = marked.where("loaded")
    values = [_value(first[name], kind).alias(name) for name, kind in TRIP_FIELDS if name in known]
    new = [F.when(first[name].isNotNull(), name) for name in TRIP_FIELD_NAMES if name not in known]
    return parse_once(marked.withColumn("_t", F.when(F.col("loaded"), F.struct(*values))).withColumn(
        "new_fields", F.array_compact(F.array(*new)) if new else F.array().cast("array<string>")).drop("_p"))


def _field(name: str) -> Column:
    return F.col("_t").getField(name)


def trip_values(strict: bool = False, fields: list[str] | None = None) -> list[Column]:
    """The declared trip fields of a classified line (or some of them), timestamps converted.

    In strict mode a pickup or dropoff text that does not convert fails the
    query instead of becoming null; missing keys and JSON nulls stay null.
    """
    out = []
    for name in TRIP_FIELD_NAMES if fields is None else fields:
        value = _field(name)
        if name in (PICKUP, DROPOFF):
            parsed = parse_trip_time(value)
            if strict:
                parsed = F.when(value.isNull() | parsed.isNotNull(), parsed).otherwise(
                    F.raise_error(F.concat(F.lit(f"cannot convert {name} text '"), value,
                                           F.lit("' to a timestamp"))).cast("timestamp"))
            value = parsed
        out.append(value.alias(name))
    return out


def trip_rows(lines: DataFrame, strict: bool = False, keep: list[str] | None = None
              ) -> DataFrame:
    """Loaded trip rows: one per line that is a JSON object, declared fields typed."""
    extra = [c for c in (keep or []) if c not in ("file_name", "line_number")]
    classified = classify_lines(lines.select("file_name", "line_number", "line", *extra),
                                only_loaded=True)
    return classified.select("file_name", "line_number", *trip_values(strict), *extra)


def raw_times(lines: DataFrame) -> DataFrame:
    """Loaded lines with their pickup and dropoff texts and converted values."""
    classified = classify_lines(lines.select("file_name", "line_number", "line"),
                                only_loaded=True)
    return classified.select("file_name", "line_number",
                             _field(PICKUP).alias("pickup_text"),
                             _field(DROPOFF).alias("dropoff_text"),
                             parse_trip_time(_field(PICKUP)).alias("pickup"),
                             parse_trip_time(_field(DROPOFF)).alias("dropoff"))


def bad_time_texts(lines: DataFrame) -> DataFrame:
    """Loaded lines holding a pickup or dropoff text that does not convert."""
    times = raw_times(lines)
    bad = ((F.col("pickup_text").isNotNull() & F.col("pickup").isNull())
           | (F.col("dropoff_text").isNotNull() & F.col("dropoff").isNull()))
    return times.where(bad)


def checked_rows(lines: DataFrame) -> DataFrame:
    """Every line with its trip values, whether it loads, and whether a time text does not convert."""
    def unreadable(name):
        return _field(name).isNotNull() & parse_trip_time(_field(name)).isNull()

    return classify_lines(lines.select("file_name", "line_number", "line")).select(
        "file_name", "line_number", *trip_values(), "loaded",
        (F.col("loaded") & (unreadable(PICKUP) | unreadable(DROPOFF))).alias("bad"))


def file_outcomes(checked: DataFrame) -> DataFrame:
    """Per file whether it loads (no bad row), with its log level, loaded and bad rows."""
    counts = checked.groupBy("file_name").agg(F.count_if("loaded").alias("rows"),
                                              F.count_if("bad").alias("bad_rows"))
    good = F.col("bad_rows") == 0
    return counts.select(
        "file_name", F.when(good, "success").otherwise("error").alias("ingest_status"),
        F.when(good, 20).otherwise(40).alias("level_no"),
        F.when(good, F.col("rows")).otherwise(0).alias("loaded_rows"), "bad_rows")


QUARANTINE_REASONS = ["blank", "malformed", "missing_trip_id", "bad_pickup", "bad_dropoff",
                      "dropoff_before_pickup", "negative_fare"]


def quarantine_reason() -> Column:
    """The first failed check of a classified line, or null when it passes."""
    pickup = parse_trip_time(_field(PICKUP))
    dropoff = parse_trip_time(_field(DROPOFF))
    return (F.when(F.col("blank"), F.lit("blank"))
            .when(~F.col("loaded"), F.lit("malformed"))
            .when(_field("trip_id").isNull(), F.lit("missing_trip_id"))
            .when(pickup.isNull(), F.lit("bad_pickup"))
            .when(dropoff.isNull(), F.lit("bad_dropoff"))
            .when(dropoff < pickup, F.lit("dropoff_before_pickup"))
            .when(_field("fare_amount") < 0, F.lit("negative_fare")))


def trip_quarantine(lines: DataFrame) -> DataFrame:
    classified = classify_lines(lines.select("file_name", "line_number", "line")).withColumn(
        "reason", quarantine_reason())
    return (classified.where(F.col("reason").isNotNull())
            .select("file_name", "line_number", "reason", "line"))


def split_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that pass every check, quarantined lines with their reason)."""
    classified = classify_lines(lines.select("file_name", "line_number", "line")).withColumn(
        "reason", quarantine_reason())
    good = classified.where(F.col("reason").isNull()).select(
        "file_name", "line_number", *trip_values())
    bad = classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_number", "reason", "line")
    return good, bad


def arrival_order() -> Column:
    """Order of a copy: earliest file, then smallest file name, then line."""
    return F.struct("file_modified", "file_name", "line_number")


def trip_dedup(lines: DataFrame) -> DataFrame:
    """One row per trip_id: the copy that arrived first.

    ``min_by`` is a partial aggregate: copies of a trip are reduced on the
    map side, so a trip id repeated across many files never piles up in
    one task.
    """
    rows = trip_rows(lines, keep=["file_modified"]).where(F.col("trip_id").isNotNull())
    others = [c for c in TRIP_COLUMNS if c != "trip_id"]
    first = rows.groupBy("trip_id").agg(
        F.min_by(F.struct(*others), arrival_order()).alias("r"))
    return first.select(*[F.col("trip_id") if c == "trip_id" else F.col(f"r.{c}")
                          for c in TRIP_COLUMNS])


def trip_day_completeness(lines: DataFrame, percent: float = 99) -> DataFrame:
    """Per UTC pickup day when ``percent`` of its trips had arrived.

    A trip arrives with its first copy.  Trips are counted per day and arrival
    time before they are summed up in order, so no task sees a day's trips.
    """
    rows = trip_rows(lines, keep=["file_modified"]).where(F.col("trip_id").isNotNull())
    firsts = rows.groupBy("trip_id").agg(F.min_by(F.struct(PICKUP), arrival_order())[PICKUP].alias("pickup"),
                                         F.min("file_modified").alias("arrival"))
    arrivals = (firsts.where(F.col("pickup").isNotNull())
                .groupBy(F.to_date("pickup").alias("pickup_date"), "arrival").agg(F.count(F.lit(1)).alias("n")))
    day = Window.partitionBy("pickup_date")
    summed = (arrivals.withColumn("trips", F.sum("n").over(day))
              .withColumn("arrived", F.sum("n").over(day.orderBy("arrival"))))
    midnight = F.date_add("pickup_date", 1).cast("timestamp")
    return summed.groupBy("pickup_date").agg(
        F.max("trips").alias("trips"), F.min("arrival").alias("first_arrival"),
        F.min(F.when(F.col("arrived") * 100 >= F.col("trips") * F.lit(percent), F.col("arrival"))).alias("complete_at"),
        F.max("arrival").alias("last_arrival")).withColumn(
        "delay_hours", seconds_between(F.col("complete_at"), midnight) / F.lit(3600.0))


def trip_repeated_loads(lines: DataFrame, attempts: DataFrame) -> DataFrame:
    """File contents that were loaded more than once, with the surplus rows.

    Two files have the same content if they have as many lines with the same
    two sums of line hashes; the sums are taken line by line in any order, so
    a large file is spread over many tasks.
    """
    def digest(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), "line_number", "line").cast("decimal(20,0)"))

    files = classify_lines(lines.select("file_name", "file_modified", "line_number", "line")).groupBy("file_name").agg(
        F.min("file_modified").alias("file_modified"), F.count(F.lit(1)).alias("n"), digest(1).alias("one"),
        digest(2).alias("two"), F.count_if("loaded").alias("rows"))
    loads = (attempts.dropDuplicates(["record_id"]).select(F.explode(F.array_distinct("files")).alias("file_name"))
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("loads")))
    contents = files.join(loads, "file_name", "left").groupBy("n", "one", "two").agg(
        F.min(F.struct("file_modified", "file_name"))["file_name"].alias("file_name"),
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("loads"), F.lit(0)).alias("loads"), F.max("rows").alias("rows"))
    return contents.where("loads > 1 AND rows > 0").select(
        "file_name", "files", "loads", "rows", (F.col("rows") * (F.col("loads") - 1)).alias("surplus_rows"))


def trip_rescued_values(lines: DataFrame) -> DataFrame:
    """Every value of a landed line that its loaded row does not hold, as JSON text with the reason."""
    loaded = classify_lines(lines.select("file_name", "line_number", "line"), only_loaded=True)
    row = F.struct(*trip_values()).alias("row")
    entries = parse_once(loaded.select("file_name", "line_number", row, F.map_entries(F.from_json(
        "line", "map<string,variant>", JSON_OPTIONS)).alias("entries")))
    values = entries.select("file_name", "line_number", "row", F.inline("entries")).where(
        F.schema_of_variant("value") != "VOID")
    held = F.lit(False)
    for name, kind in TRIP_FIELDS:
        column = F.col("row")[name]
        if isinstance(kind, T.StructType):
            inner = F.map_entries(F.try_variant_get("value", "$", "map<string,variant>"))
            lacking = [F.when(column[f.name].isNull(), f.name) for f in kind.fields]
            filled = F.array_except(F.array(*[F.lit(f.name) for f in kind.fields]), F.array(*lacking))
            values_of = F.transform(F.filter(inner, lambda e: F.schema_of_variant(e["value"]) != "VOID"),
                                    lambda e: e["key"])
            column = F.when(column.isNotNull() & (F.size(F.array_except(values_of, filled)) == 0), F.lit(True))
        held = held | ((F.col("key") == name) & column.isNotNull())
    reason = F.when(F.col("key").isin(TRIP_FIELD_NAMES), "not_converted").otherwise("undeclared")
    return values.where(~held).select("file_name", "line_number", F.col("key").alias("field"),
                                      reason.alias("reason"), F.to_json("value").alias("value"))


def trip_file_counts(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, blank, malformed and loaded lines, failed times."""
    classified = classify_lines(lines.select("file_name", "file_modified", "line"))
    loaded = F.col("loaded")
    return classified.groupBy("file_name").agg(
        F.max("file_modified").alias("file_modified"),
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("blank"), F.lit(1))).alias("blank_lines"),
        F.count(F.when(~F.col("blank") & ~loaded, F.lit(1))).alias("malformed_lines"),
        F.count(F.when(loaded, F.lit(1))).alias("loaded_rows"),
        F.count(F.when(loaded & parse_trip_time(_field(PICKUP)).isNull(), F.lit(1)))
        .alias("null_pickup_rows"),
        F.count(F.when(loaded & parse_trip_time(_field(DROPOFF)).isNull(), F.lit(1)))
        .alias("null_dropoff_rows"))


def trip_preview(lines: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` loaded rows by (file_name, line_number): a top-n, not a sort."""
    return trip_rows(lines).orderBy("file_name", "line_number").limit(n)


def trip_null_profile(lines: DataFrame) -> DataFrame:
    """Nulls per declared field over all loaded rows, in one aggregation."""
    rows = trip_rows(lines)
    counts = rows.agg(F.count(F.lit(1)).alias("rows"),
                      *[F.count(F.when(F.col(n).isNull(), F.lit(1))).alias(n)
                        for n in TRIP_FIELD_NAMES])
    long = counts.unpivot("rows", TRIP_FIELD_NAMES, "field", "nulls")
    return long.select("field", "rows", "nulls",
                       F.when(F.col("rows") == 0, F.lit(0.0))
                       .otherwise(F.col("nulls") / F.col("rows")).alias("null_fraction"))


def trip_validation_daily(lines: DataFrame) -> DataFrame:
    """Per UTC pickup day: trips and those breaking basic trip rules."""
    rows = trip_rows(lines)
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    return rows.groupBy(F.to_date(pickup).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(pickup.isNotNull() & dropoff.isNotNull() & (dropoff < pickup), F.lit(1)))
        .alias("dropoff_before_pickup"),
        F.count(F.when(F.col("fare_amount") < 0, F.lit(1))).alias("negative_fare"),
        F.count(F.when(F.col("trip_distance") == 0, F.lit(1))).alias("zero_distance"),
        F.count(F.when(F.col("passenger_count").isNull(), F.lit(1)))
        .alias("missing_passenger_count"),
        F.count(F.when(dropoff.isNull(), F.lit(1))).alias("null_dropoff"))


def late_file_report(lines: DataFrame, hours: float = 24.0) -> DataFrame:
    """Files that landed more than ``hours`` after the latest pickup they hold."""
    rows = trip_rows(lines, keep=["file_modified"])
    per_file = rows.groupBy("file_name").agg(
        F.max("file_modified").alias("file_modified"),
        F.max(PICKUP).alias("max_pickup"),
        F.count(F.lit(1)).alias("rows"))
    lateness = seconds_between(F.col("file_modified"), F.col("max_pickup")) / F.lit(3600.0)
    return (per_file.where(F.col("max_pickup").isNotNull())
            .withColumn("lateness_hours", lateness)
            .where(F.col("lateness_hours") > F.lit(float(hours)))
            .select("file_name", "file_modified", "max_pickup", "lateness_hours", "rows"))


def ingest_reconciliation(lines: DataFrame) -> DataFrame:
    """Per UTC arrival day: files, lines, loaded, quarantined and new trip ids.

    Lines are parsed once and aggregated per (arrival day, trip id, file);
    that narrow aggregate is checkpointed to the shared checkpoint folder,
    and both the per-day counts and the first arrival of each trip id are
    computed from it, so no line is parsed twice.
    """
    classified = classify_lines(lines).withColumn("reason", quarantine_reason())
    trip_id = F.when(F.col("loaded"), _field("trip_id"))
    grouped = classified.groupBy(
        F.to_date("file_modified").alias("arrival_date"), trip_id.alias("trip_id"),
        "file_name").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(F.col("loaded"), F.lit(1))).alias("_loaded"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("_quarantined"),
        F.min(F.when(trip_id.isNotNull(), arrival_order())).alias("_first")).checkpoint()
    per_day = grouped.groupBy("arrival_date").agg(
        F.count_distinct("file_name").alias("files"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_loaded").cast("bigint").alias("loaded_rows"),
        F.sum("_quarantined").cast("bigint").alias("quarantined_lines"))
    firsts = (grouped.where(F.col("_first").isNotNull()).groupBy("trip_id")
              .agg(F.min_by("arrival_date", "_first").alias("arrival_date")))
    new_ids = firsts.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("new_trip_ids"))
    return per_day.join(new_ids, "arrival_date", "left").select(
        "arrival_date", "files", "lines", "loaded_rows", "quarantined_lines",
        F.coalesce(F.col("new_trip_ids"), F.lit(0)).alias("new_trip_ids"))


# -- schemas of landed lines ---------------------------------------------------

#: Decimals other than whole numbers beyond 64 bits: their digits don't matter.
FRACTION = r"DECIMAL\((?!(?:19|[2-9]\d),0\))\d+,\d+\)"


def plain_shape(shape: Column) -> Column:
    """A shape without the digits of its decimals; one with quoted names, which could hold any text, stays as it is."""
    return F.when(shape.contains("`"), shape).otherwise(F.regexp_replace(shape, FRACTION, "DOUBLE"))


def line_shapes(lines: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and ``shape`` of every line that is one JSON object: its fields and their kinds, as type text.

    Lines of one source share few shapes, so later steps work on those
    instead of lines.  Of a repeated key the last value counts.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # A whole number written with a fraction stays one: its last zeros are turned into a five.
    text = F.regexp_replace("line", r"(\d{18}\.)0+(?!\d)", "$15")
    parsed = parse_once(lines.where(~is_blank(F.col("line"))).select(*keep, text.alias("line")).withColumn(
        "_v", F.from_json(framed(F.col("line")), "array<variant>", JSON_OPTIONS)))
    end = F.try_variant_get(F.get("_v", F.lit(1)), f"$.{END}", "long")
    shape = F.schema_of_variant(F.get("_v", F.lit(0)))
    shapes = parse_once(parsed.where(frame_holds(F.col("_v"), end, F.col("line"))).select(*keep, shape.alias("shape")))
    return shapes.where(F.col("shape").startswith("OBJECT<")).withColumn("shape", plain_shape(F.col("shape")))


#: Kinds of the types in a shape; the decimals left are whole numbers beyond 64 bits.
KINDS = {"BIGINT": "int", "DOUBLE": "frac", "FLOAT": "frac", "DECIMAL": "big", "BOOLEAN": "bool", "STRING": "str",
         "VOID": "null"}
SHAPE_PART = re.compile(r"(?P<name>`(?:[^`]|``)*`|[^\s<>,:`]+): |OBJECT<|ARRAY<|>|[A-Z]+(?:\(\d+,\d+\))?")


def leaves_of(shape: str) -> list[tuple[str, str]]:
    """(field, kind) of each leaf of a shape; nested objects give their fields by dotted path."""
    found, path, arrays = [], [], 0
    for part in SHAPE_PART.finditer(shape):
        text = part[0]
        if text == "ARRAY<" or arrays:
            if text == "ARRAY<" and not arrays:
                found.append((".".join(path), "other"))
            arrays += text.endswith("<") - (text == ">")
            if not arrays:
                path.pop()
        elif part["name"]:
            name = part["name"]
            path.append(name[1:-1].replace("``", "`") if name[0] == "`" else name)
        elif text == "OBJECT<":
            continue
        elif text == ">":
            path = path[:-1]
        else:
            kind = "frac" if re.fullmatch(FRACTION, text) else KINDS.get(text.split("(")[0], "other")
            found.append((".".join(path), kind))
            path.pop()
    return found


def leaf_fields(shapes: DataFrame, keep_shape: bool = False) -> DataFrame:
    """``shapes`` with a row for each leaf field: field and kind instead of (or beside) the shape.

    A key with a null value counts as present.
    """
    @F.pandas_udf("array<struct<field string, kind string>>")
    def leaves(texts: pd.Series) -> pd.Series:
        return texts.map(leaves_of)

    others = [c for c in shapes.columns if keep_shape or c != "shape"]
    return shapes.select(*others, F.inline(leaves("shape")))


def data_type_of(kinds: Column) -> Column:
    """Spark type name from the set of non-null JSON kinds a field holds."""
    def only(*allowed: str) -> Column:
        return F.forall(kinds, lambda k: k.isin(*allowed))

    return (F.when(F.size(kinds) == 0, F.lit("string"))
            .when(only("int"), F.lit("bigint"))
            .when(only("int", "big", "frac") & F.array_contains(kinds, "frac"), F.lit("double"))
            .when(only("bool"), F.lit("boolean"))
            .otherwise(F.lit("string")))


def file_shapes(lines: DataFrame) -> DataFrame:
    """The distinct shapes of each file's lines: a summary from which schemas are made.

    Summaries of different files can be put together, so a file's lines are read once.
    """
    return line_shapes(lines, ["file_name", "file_modified"]).distinct()


def schema_of_shapes(shapes: DataFrame) -> DataFrame:
    """The typed schema behind some shapes, as (field, data_type) rows."""
    leaves = leaf_fields(shapes.select("shape").distinct())
    kinds = leaves.groupBy("field").agg(
        F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("kinds"))
    return kinds.select("field", data_type_of(F.col("kinds")).alias("data_type"))


def trip_schema_inference(lines: DataFrame) -> DataFrame:
    """The typed schema of every landed line, as (field, data_type) rows (no sampling)."""
    return schema_of_shapes(line_shapes(lines, []))


def schema_from_fields(fields: list[tuple[str, str]]) -> T.StructType:
    """A StructType from (dotted field, Spark type name) pairs."""
    tree: dict = {}
    for name, type_name in fields:
        parts = name.split(".")
        node = tree
        for part in parts[:-1]:
            node = node.setdefault(part, {})
            if not isinstance(node, dict):
                raise ValueError(f"field {name} is both a leaf and an object")
        node[parts[-1]] = type_name

    def build(node: dict) -> T.StructType:
        return T.StructType([
            T.StructField(k, build(v) if isinstance(v, dict) else T._parse_datatype_string(v))
            for k, v in node.items()])

    return build(tree)


def trip_schema_drift(lines: DataFrame, known: list[str] | None = None) -> DataFrame:
    """Top-level keys outside ``known``: lines and files carrying each."""
    known = BASE_FIELDS if known is None else known
    parsed = parse_once(lines.where(~is_blank(F.col("line"))).select("file_name", "file_modified", "line", F.from_json(
        framed(F.col("line")), "array<map<string,string>>", JSON_OPTIONS).alias("_m")))
    first, end = F.get("_m", F.lit(0)), F.get("_m", F.lit(1))[END].try_cast("long")
    keys = (parsed.where(first.isNotNull() & frame_holds(F.col("_m"), end, F.col("line")))
            .select("file_name", "file_modified", F.explode(F.array_distinct(F.map_keys(first))).alias("field")))
    unknown = keys.where(~F.col("field").isin(*known)) if known else keys
    return unknown.groupBy("field").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("file_name").alias("file_count"),
        F.min("file_modified").alias("first_file_modified"))


def trip_schema_versions(lines: DataFrame) -> DataFrame:
    """Each schema version an evolving ingest passes through, one row per field.

    A field's version is the rank of the first file (in arrival order) that
    carries it among all files that brought a new field.  The final ranking
    runs over one row per field, so it stays small.
    """
    first = F.min(F.struct("file_modified", "file_name")).alias("first")
    shapes = line_shapes(lines, ["file_modified", "file_name"]).groupBy("shape").agg(first)
    firsts = leaf_fields(shapes).groupBy("field").agg(F.min("first").alias("first"))
    order = Window.orderBy("first.file_modified", "first.file_name")
    return firsts.select(
        "field", F.dense_rank().over(order).cast("int").alias("version"),
        F.col("first.file_name").alias("first_file_name"),
        F.col("first.file_modified").alias("first_file_modified"))


def trip_hourly_counts(rows: DataFrame, *within: str) -> DataFrame:
    """Per UTC pickup hour (within each value of ``within``): trips and fare total, rows without pickup left out."""
    with_pickup = rows.where(F.col(PICKUP).isNotNull())
    return with_pickup.groupBy(*within, hour_start(F.col(PICKUP)).alias("window_start")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_total")).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "trips", "fare_total")

