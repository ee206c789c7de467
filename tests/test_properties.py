"""Properties that hold however the rows are arranged."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ingestwatch.operators import logs, progress

T0 = dt.datetime(2024, 5, 1)
values = st.lists(st.floats(min_value=0, max_value=1000, allow_nan=False), min_size=1,
                  max_size=40)


def _split(rows, cuts):
    edges = sorted({c % (len(rows) + 1) for c in cuts} | {0, len(rows)})
    return [rows[a:b] for a, b in zip(edges, edges[1:]) if b > a]


def _reports(batches):
    out = []
    for i, batch in enumerate(batches):
        cnt = len(batch)
        avg = sum(batch) / cnt if cnt else None
        out.append(("q", "r", "n", i, T0 + dt.timedelta(minutes=i), T0, cnt, 1.0, 1.0,
                    (1, 1, 1, 1, 1, 1), [("s", "0", "1", cnt)], ("k", -1),
                    [("metric", cnt, avg)]))
    return out


record = st.tuples(st.one_of(st.none(), st.sampled_from(["audit", "billing"])),
                   st.one_of(st.none(), st.tuples(st.one_of(st.none(), st.just("E")),
                                                  st.just("m"), st.just("s"))),
                   st.integers(min_value=0, max_value=60))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=30))
def test_each_record_goes_to_exactly_one_destination(spark, records):
    rows = [(i, T0, "lg", level, "L", "msg", [], False, exc, stream, None)
            for i, (stream, exc, level) in enumerate(records)]
    df = spark.createDataFrame(rows, "record_id bigint, timestamp timestamp, logger_name string, "
                               "level_no int, level_name string, message string, "
                               "properties array<struct<key:string,value:string>>, "
                               "exc_info boolean, exception struct<type:string,message:string,"
                               "stack:string>, stream_name string, query_id string")
    routed = logs.route_logs(df.unionByName(df))
    assert routed.count() == len(records)
    assert routed.select("record_id").distinct().count() == len(records)
    exported = logs.log_export(df)
    assert exported.count() == sum(1 for _, _, level in records if level >= 20)
    assert exported.where(F.col("destination").isNull()).count() == 0
