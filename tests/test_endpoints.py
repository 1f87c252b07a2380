import datetime as dt

import pytest

from stockyard.operators import endpoints as ep

T0 = dt.datetime(2024, 6, 1)

# A made-up proxy-source page: a decoy table first, then the endpoint table.
TABLE_DOC = """<html><body>
<table class="table"><tr><td>10.9.9.9</td><td>1</td></tr></table>
<table class="table table-striped table-bordered">
<thead><tr><th>IP</th><th>Port</th></tr></thead>
<tbody>
<tr><td>192.0.2.1</td><td>80</td><td>US</td></tr>
<tr><td>192.0.2.1</td><td>80</td><td>US</td></tr>
<tr><td>192.0.2.7</td><td>8080&nbsp;</td><td>US</td></tr>
<tr><td>192.0.2.9</td></tr>
</tbody></table></body></html>"""


def docs_df(spark):
    rows = [
        (1, "s1", "http", "text", T0, "a 999.1.1.1:80 b 1234.5.6.7 c 10.0.0.1:123456 d 192.0.2.1:81"),
        (2, "s2", "http", "table", T0, TABLE_DOC),
        (3, "s3", "https", "text", T0, "10.0.0.9:443"),
        (4, "s4", "socks4", "text", T0, "10.0.0.4:1080"),
        (5, "s4", "socks5", "text", T0, None),
        (6, "s5", "HTTP", "text", T0, "10.0.0.6:80"),
    ]
    return spark.createDataFrame(rows, "doc_id BIGINT, source STRING, protocol STRING, kind STRING, "
                                       "fetched_at TIMESTAMP_NTZ, body STRING")


def test_text_and_table_endpoints(spark):
    docs = docs_df(spark)
    text = [(r.doc_id, r.position, r.endpoint) for r in ep.text_endpoints(docs).filter("doc_id = 1").collect()]
    assert sorted(text) == [(1, 1, "999.1.1.1:80"), (1, 2, "234.5.6.7"), (1, 3, "10.0.0.1:12345"), (1, 4, "192.0.2.1:81")]
    table = sorted((r.doc_id, r.endpoint) for r in ep.table_endpoints(docs).collect())
    assert table == [(2, "192.0.2.1:80"), (2, "192.0.2.7:8080")]


def test_union_selects_protocols(spark):
    docs = docs_df(spark)
    http = {r.doc_id for r in ep.union_endpoints(docs, "http").collect()}
    assert http == {1, 2}
    socks = {r.doc_id for r in ep.union_endpoints(docs, "socks").collect()}
    assert socks == {4}
    with pytest.raises(ValueError):
        ep.union_endpoints(docs, "ftp")
    positions = sorted((r.position, r.endpoint) for r in ep.union_endpoints(docs, "http").filter("doc_id = 2").collect())
    assert positions == [(1, "192.0.2.1:80"), (2, "192.0.2.7:8080")]


def test_harvest_first_per_host(spark):
    kept = sorted((r.doc_id, r.position, r.endpoint) for r in ep.harvest(docs_df(spark), "http").collect())
    # 192.0.2.1 is first seen in document 1 (port 81), so document 2's copy is dropped.
    assert kept == [(1, 1, "999.1.1.1:80"), (1, 2, "234.5.6.7"), (1, 3, "10.0.0.1:12345"),
                    (1, 4, "192.0.2.1:81"), (2, 2, "192.0.2.7:8080")]


def lines_df(spark):
    lines = ["192.0.2.1:80", "192.0.2.2:80", "  192.0.2.1:8080\t", "", "   ", "host:80", "192.0.2.3:", "192.0.2.4"]
    rows = [("l1", i + 1, line) for i, line in enumerate(lines)] + [("l1", 1, "192.0.2.1:80")]
    return spark.createDataFrame(rows, "list_name STRING, line_no INT, line STRING")


def test_list_checks(spark):
    lines = lines_df(spark)
    v = {r.line_no: (r.endpoint, r.valid) for r in ep.valid_endpoints(lines, "HTTP").collect()}
    assert v == {1: ("192.0.2.1:80", True), 2: ("192.0.2.2:80", True), 3: ("192.0.2.1:8080", True),
                 6: ("host:80", False), 7: ("192.0.2.3:", False), 8: ("192.0.2.4", True)}
    with pytest.raises(ValueError):
        ep.valid_endpoints(lines, "socks")
    first = sorted((r.line_no, r.endpoint) for r in ep.first_per_host(lines).collect())
    assert first == [(1, "192.0.2.1:80"), (2, "192.0.2.2:80"), (6, "host:80"), (7, "192.0.2.3:"), (8, "192.0.2.4")]


def test_yield_and_distinct_hosts(spark):
    docs = docs_df(spark)
    y = {(r.source, r.protocol): r for r in ep.yield_by_source(docs).collect()}
    assert (y[("s1", "http")].n_candidates, y[("s1", "http")].n_valid, y[("s1", "http")].n_hosts) == (4, 4, 4)
    assert (y[("s2", "http")].n_candidates, y[("s2", "http")].n_hosts) == (2, 2)
    assert (y[("s4", "socks5")].n_docs, y[("s4", "socks5")].n_failed, y[("s4", "socks5")].n_candidates) == (1, 1, 0)
    est = {r.protocol: r.est_hosts for r in ep.approx_distinct_hosts(docs).collect()}
    assert est["http"] == 5 and est["socks5"] == 0


def test_lists_are_written_as_new_versions(spark, tmp_path):
    from stockyard.plans.endpoints import write_proxy_lists
    from stockyard.sources import store

    root = str(tmp_path / "lists")
    first = store.write_lines(spark.createDataFrame([("a",), ("b",)], "endpoint STRING"), "endpoint", root)
    second = store.write_lines(spark.createDataFrame([("c",)], "endpoint STRING"), "endpoint", root)
    assert first != second and store.exists(spark, first)
    assert [r.value for r in store.latest_lines(spark, root).collect()] == ["c"]
    entries = ep.list_entries(lines_df(spark))
    path = write_proxy_lists(entries, str(tmp_path / "saved"))
    lines = [r.value for r in spark.read.text(f"{path}/list_name=l1").collect()]
    assert lines == [r.entry for r in entries.orderBy("line_no").collect()]
