"""URL verdicts, archives and vector search against plain versions and odd rows."""

import hashlib
import io
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from stockyard.llm import url_filter, vector_search, warc_zip


def test_hosts_paths_and_rules(spark):
    urls = {
        "https://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://b.net/x": ("b.net", "/x", "net/", "block"), "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://m.example.com/de/1#x?y": ("m.example.com", "/de/1", "example.com/de/", "block"), "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "x://h?a/b": ("h", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, None, "kept", "clash") for u in urls], "url string, html string, more string, host string")
    rows = url_filter.filter_urls(pages).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == urls and rows[0].more == "kept"
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_distrust_flows_back_and_trust_forward(spark):
    """The hosts are made up: one links only to a blocked host, one is linked from a trusted host."""
    edges = spark.createDataFrame([("farm", "bad", 3), ("good", "friend", 1), ("friend", "bad", 1), ("friend", "good", 9)], "src string, dst string, n long")
    seeds = spark.createDataFrame([("bad", 0.0, 1.0), ("good", 1.0, 0.0), ("farm", 0.0, 0.0), ("friend", 0.0, 0.0)], "host string, trust double, distrust double")
    got = {r.host: r for r in url_filter.propagate(edges, seeds, tolerance=1e-6, max_steps=200).collect()}
    hosts = ["farm", "bad", "good", "friend"]
    n = np.zeros((4, 4))
    for src, dst, count in (("farm", "bad", 3), ("good", "friend", 1), ("friend", "bad", 1), ("friend", "good", 9)):
        n[hosts.index(src), hosts.index(dst)] = count
    forward = n / np.maximum(n.sum(axis=1, keepdims=True), 1)
    back = n.T / np.maximum(n.T.sum(axis=1, keepdims=True), 1)
    for name, share, seed in (("trust", forward, [0, 0, 1, 0]), ("distrust", back, [0, 1, 0, 0])):
        want = np.linalg.solve(np.eye(4) - 0.85 * share.T, seed)
        assert np.allclose([got[h][name] for h in hosts], want, atol=1e-4)
    assert got["farm"].distrust > 0.5 > got["farm"].trust and got["friend"].trust > got["friend"].distrust


def test_subdomains_are_linked_through_a_domain_without_pages(spark):
    # Made-up hosts: the rule blocks one, the others have no rule.
    pages = spark.createDataFrame([(f"http://{h}/", None) for h in ("a.shop.test", "b.shop.test", "c.other.test", "10.0.0.1")], "url string, html string")
    rows = {r.host: r.distrust for r in url_filter.filter_urls(pages, [("block", "a.shop.test/")]).collect()}
    assert rows["b.shop.test"] > 0.1 and rows["c.other.test"] == rows["10.0.0.1"] == 0


def test_archives_give_back_every_page(spark):
    long = "<p>page</p>" * 30_000
    pages = [(1, "http://a/\r\nx", "é" * 60), (2, None, "é" * 60), (3, "http://c/", None), (4, "http://d/", "short"), (5, "http://e/", "short"), (6, "u", long), (7, "u", long), (None, "u", "x")]
    records = {r.record_id: r for r in warc_zip.read_archives(warc_zip.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()}
    assert len(records) == len(pages)
    for page_id, _, html in pages:
        r, raw = records[None if page_id is None else str(page_id)], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (r.record_type, r.refers_to) == {2: ("revisit", "1"), 7: ("revisit", "6")}.get(page_id, ("response", None))
        assert r.payload is None if r.refers_to else bytes(r.payload) == raw
    repeated = spark.createDataFrame([(1, "u", long), (2, "u", long), (2, "u", "another"), (2, "u", "é" * 60)], "page_id long, url string, html string")
    found = warc_zip.read_archives(warc_zip.archive_pages(repeated)).select("record_id", "record_type", "payload_bytes").collect()
    assert sorted(map(tuple, found)) == [("1", "response", len(long)), ("2", "response", 7), ("2", "response", 120), ("2", "revisit", len(long))]
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc_zip.read_archives(warc_zip.archive_pages(none)).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_members_of_plain_and_zip64_files(wide, monkeypatch):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as archive:
        archive.comment = b"a note"
        for name in ("one", "zwölf"):
            archive.writestr(name, name * 9)
    raw = held.getvalue()
    assert (b"PK\x06\x06" in raw) == wide
    members = warc_zip.stored_members(pa.BufferReader(raw))
    assert {name: raw[at : at + size].decode() for name, (at, size) in members.items()} == {"one": "one" * 9, "zwölf": "zwölf" * 9}


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "DATA_ROWS", 700)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 40)
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(12, 8))
    data = np.round(centers[rng.integers(0, 12, 2000)] + 0.1 * rng.normal(size=(2000, 8)), 2)
    data[500:900] = data[500]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(2000, None), (2050, [1.0, None] * 4), (2100, [float("nan")] * 8), (2150, [float("inf")] * 8), (2200, []), (None, [9.0] * 8)]
    got = vector_search.top_matches(spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>"), "vec_id % 50 = 0").collect()
    whole = np.floor(data * 256)
    want = {}
    for i in range(0, 2000, 50):
        score = whole @ whole[i]
        score[i] = -np.inf
        want |= {(i, rank): (j, score[j]) for rank, j in enumerate(np.argsort(-score, kind="stable")[:5], start=1)}
    assert len(got) == len(want) and {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == want
