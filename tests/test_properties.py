"""Property tests: cell cleaning against a plain rule, and current-response
selection against partitioning and row order."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockyard.functions.text import cell_is_bad, cell_value
from stockyard.operators.responses import current_responses

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def rule(raw):
    s = raw.replace("+", "").replace("%", "").replace(",", "")
    if s == "":
        return 0.0, False
    if NUMBER.fullmatch(s):
        return float(s), False
    return None, True


cells = st.text(alphabet="0123456789+-%,.e() a", max_size=8)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cells, min_size=1, max_size=40))
def test_cell_cleaning_follows_the_rule(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "raw STRING")
    got = [(r.v, r.b) for r in df.select(cell_value("raw").alias("v"), cell_is_bad("raw").alias("b")).collect()]
    assert got == [rule(r) for r in raws]


T0 = dt.datetime(2026, 12, 1)
responses = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.sampled_from(["consolidated", "standalone", "other"]),
        st.sampled_from([200, 404, 429]),
        st.one_of(st.none(), st.text(alphabet="ab", max_size=3)),
        st.integers(0, 5),
        st.integers(0, 5),
    ),
    min_size=1, max_size=30,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(responses, st.integers(1, 6))
def test_current_response_ignores_partitioning(spark, rows, parts):
    data = [(s, b, f"u{s}", code, h, T0 + dt.timedelta(hours=f), T0 + dt.timedelta(hours=f + lag))
            for s, b, code, h, f, lag in rows]
    schema = ("stock_id BIGINT, basis STRING, url STRING, status INT, html STRING, "
              "fetched_at TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ")
    df = spark.createDataFrame(data, schema)
    one = sorted(tuple(r) for r in current_responses(df.coalesce(1)).collect())
    shuffled = df.repartition(parts).orderBy(F.rand(7))
    assert sorted(tuple(r) for r in current_responses(shuffled).collect()) == one
    keys = [(r[0], r[1]) for r in one]
    assert len(keys) == len(set(keys))
    assert all(b in ("consolidated", "standalone") for _, b in keys)
