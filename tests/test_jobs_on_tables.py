"""Jobs over the stored tables, checked against brute-force pandas versions."""

import datetime as dt
import json
import math
import os
import re
import statistics

import pandas as pd
import pytest

from stockyard.operators import analytics
from stockyard.plans import companies, endpoints, fundamentals, refresh, reports, stocks

AS_OF = pd.Timestamp("2027-01-06 12:00:00")


def pdf(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ddir(request, data_root):
    return os.path.join(data_root, request.param)


def stale_ids(d):
    s, p = pdf(d, "stock_master"), pdf(d, "page_snapshots")
    s = s[s.index_id == 1].merge(p[["stock_id", "modifiedon"]], on="stock_id", how="left", indicator=True)
    age = AS_OF - pd.to_datetime(s.modifiedon)
    return s[(s._merge == "left_only") | (s.modifiedon.notna() & (age > pd.Timedelta(days=15)))]


def test_stale_stocks_and_worklist(spark, ddir):
    exp = stale_ids(ddir)
    got = refresh.stale_stocks(spark, ddir).toPandas()
    assert sorted(got.stock_id) == sorted(exp.stock_id)
    wl = refresh.sector_worklist(spark, ddir).collect()
    assert sum(len(r.work) for r in wl) == len(exp)
    for r in wl:
        ids = [w.stock_id for w in r.work]
        assert ids == sorted(ids)
    ranks = sorted(wl, key=lambda r: r["rank"])
    assert [r["rank"] for r in ranks] == list(range(1, len(wl) + 1))
    assert all(a.n >= b.n for a, b in zip(ranks, ranks[1:]))


def test_page_coverage_adds_up(spark, ddir):
    for r in refresh.page_coverage_by_index(spark, ddir).collect():
        assert r.n_never + r.n_undated + r.n_stale + r.n_fresh == r.n_stocks


def test_current_responses(spark, ddir):
    raw = pdf(ddir, "fetch_responses")
    raw = raw[raw.basis.isin(["consolidated", "standalone"])].copy()
    raw["is200"] = raw.status == 200
    raw["hl"] = raw.html.str.len().fillna(-1)
    raw = raw.sort_values(["fetched_at", "landed_at", "is200", "hl"], ascending=False)
    exp = raw.drop_duplicates(["stock_id", "basis"])
    got = reports.land_fetch_responses(spark, ddir).toPandas()
    m = exp.merge(got, on=["stock_id", "basis"], suffixes=("", "_g"))
    assert len(m) == len(exp) == len(got)
    assert (m.fetched_at == m.fetched_at_g).all() and (m.landed_at == m.landed_at_g).all()
    assert (m.status == m.status_g).all()


def test_first_search_hit(spark, ddir):
    raw = pdf(ddir, "search_results")
    raw["n"] = raw.body.str.len()
    latest = raw.sort_values(["fetched_at", "n", "body"], ascending=False).drop_duplicates("query")
    got = {r.query: (r.n_hits, r.first_url) for r in stocks.first_search_hit(spark, ddir).collect()}
    for q, body in zip(latest["query"], latest.body):
        try:
            v = json.loads(body)
            ok = isinstance(v, list) and all(isinstance(x, dict) for x in v)
        except ValueError:
            ok = False
        if ok:
            assert got[q][0] == len(v)
            assert got[q][1] == (v[0].get("url") if v else None)
        else:
            assert got[q][0] is None


def long_facts(d):
    w = pdf(d, "yearly_financials").drop_duplicates(["stock_id", "year"])
    long = w.melt(["stock_id", "year"], var_name="metric", value_name="value")
    return long[long.value.notna()]


def test_fundamentals_long_and_yoy(spark, ddir):
    long = long_facts(ddir)
    got = fundamentals.fundamentals_long(spark, ddir).toPandas()
    assert len(got) == len(long)
    prev = long.assign(year=long.year + 1).rename(columns={"value": "prev_value"})
    exp = long.merge(prev, on=["stock_id", "metric", "year"])
    yoy = reports.metric_yoy_growth(spark, ddir).toPandas()
    assert len(yoy) == len(exp)
    m = exp.merge(yoy, on=["stock_id", "metric", "year"], suffixes=("", "_g"))
    g = (m.value - m.prev_value) / m.prev_value.abs()
    ok = ((m.prev_value == 0) & m.growth.isna()) | ((g - m.growth).abs() < 1e-9)
    assert ok.all()


def test_sales_cagr(spark, ddir):
    w = pdf(ddir, "yearly_financials").drop_duplicates(["stock_id", "year"])
    pos = w[w.sales > 0]
    exp = {}
    for sid, g in pos.groupby("stock_id"):
        end = g.year.max()
        start = g[g.year == end - 5]
        if len(start):
            s0, s1 = start.sales.iloc[0], g[g.year == end].sales.iloc[0]
            exp[sid] = (s1 / s0) ** 0.2 - 1
    got = {r.stock_id: r.cagr for r in reports.sales_cagr(spark, ddir).collect()}
    assert set(got) == set(exp)
    assert all(math.isclose(got[k], exp[k], rel_tol=1e-9, abs_tol=1e-12) for k in exp)


def test_top_sales_and_roce_rank(spark, ddir):
    w = pdf(ddir, "yearly_financials").drop_duplicates(["stock_id", "year"])
    s = pdf(ddir, "stock_master")
    c = w[(w.year == 2026) & w.sales.notna()].merge(s[s.sector.notna() & (s.sector != "")], on="stock_id")
    exp = c.sort_values(["sector", "sales", "stock_id"], ascending=[True, False, True]).groupby("sector").head(10)
    got = reports.top_sales_by_sector(spark, ddir).toPandas()
    assert sorted(zip(got.sector, got.stock_id)) == sorted(zip(exp.sector, exp.stock_id))
    r = w[(w.year == 2026) & w.roce.notna()].merge(s[s.industry.notna() & (s.industry != "")], on="stock_id")
    got = {x.stock_id: x.pct_rank for x in reports.roce_rank_in_industry(spark, ddir).collect()}
    for ind, g in r.groupby("industry"):
        n = len(g)
        for sid, roce in zip(g.stock_id, g.roce):
            rank = 1 + (g.roce < roce).sum()
            assert math.isclose(got[sid], 0.0 if n == 1 else (rank - 1) / (n - 1))


def test_metric_coverage(spark, ddir):
    long = long_facts(ddir)
    got = {r.metric: r for r in reports.metric_coverage(spark, ddir).collect()}
    assert len(got) == 38
    for m, g in long.groupby("metric"):
        assert got[m].n_values == len(g) and got[m].n_zero == (g.value == 0).sum()
        assert got[m].n_stocks == g.stock_id.nunique()


def test_quantiles_within_rank_error(spark, ddir):
    long = long_facts(ddir)
    got = {(r.metric, r.year): r for r in reports.approx_metric_quantiles(spark, ddir).collect()}
    for (m, y), g in long.groupby(["metric", "year"]):
        vals = g.value.to_numpy()
        r = got[(m, y)]
        assert r.n == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90)]:
            assert v in set(vals)
            # With ties a value covers the ranks from (count below) + 1 to
            # (count at or below); the target rank must fall in that span.
            tol = math.ceil(0.01 * len(vals))
            lo, hi = (vals < v).sum() + 1, (vals <= v).sum()
            assert lo - tol - 1 <= q * len(vals) <= hi + tol


def test_crawl_status_and_hotspots(spark, ddir):
    raw = pdf(ddir, "fetch_responses").drop_duplicates()
    raw["day"] = raw.fetched_at.dt.date
    got = {(r.day, r.basis, r.status): r for r in reports.crawl_status_daily(spark, ddir).collect()}
    for (day, basis, status), g in raw.groupby(["day", "basis", "status"]):
        r = got[(day, basis, status)]
        assert r.n_responses == len(g) and r.n_stocks == g.stock_id.nunique()
        assert r.n_empty == (g.html.isna() | (g.html == "")).sum()
    hot = {r.stock_id: r for r in reports.refetch_hotspots(spark, ddir).collect()}
    counts = raw.groupby("stock_id").size()
    assert set(hot) == set(counts[counts >= 3].index)
    for sid, r in hot.items():
        assert math.isclose(r.share, counts[sid] / len(raw))


def test_heavy_hitters_bounds(spark, ddir):
    raw = pdf(ddir, "fetch_responses")
    n = len(raw)
    counts = raw.groupby("stock_id").size()
    got = {r.stock_id: r.est_count for r in reports.approx_refetch_heavy_hitters(spark, ddir).collect()}
    assert len(got) <= 20
    for sid, c in counts.items():
        if c >= 0.02 * n:
            assert sid in got
        if c < 0.01 * n:
            assert sid not in got
    for sid, est in got.items():
        assert counts[sid] - 0.005 * n <= est <= counts[sid]


def test_proxy_lists(spark, ddir):
    lines = pdf(ddir, "proxy_lines").drop_duplicates(["list_name", "line_no"])
    lines["e"] = lines.line.str.strip()
    lines = lines[lines.e != ""].sort_values(["list_name", "line_no"])
    lines["host"] = lines.e.str.split(":").str[0]
    exp = lines.drop_duplicates(["list_name", "host"])
    got = endpoints.first_per_host(spark, ddir).toPandas()
    assert sorted(zip(got.list_name, got.line_no)) == sorted(zip(exp.list_name, exp.line_no))
    docs = pdf(ddir, "endpoint_docs")
    docs = docs[(docs.kind == "text") & docs.body.notna()]
    pat = re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]{1,5})?")
    exp_rows = sorted((d, i + 1, m) for d, b in zip(docs.doc_id, docs.body) for i, m in enumerate(pat.findall(b)))
    got_rows = sorted((r.doc_id, r.position, r.endpoint) for r in endpoints.extract_endpoints(spark, ddir).collect())
    assert got_rows == exp_rows


def test_review_sample(spark, ddir):
    exp = stale_ids(ddir)
    got = reports.review_sample_by_sector(spark, ddir).toPandas()
    again = reports.review_sample_by_sector(spark, ddir).toPandas()
    assert sorted(got.stock_id) == sorted(again.stock_id)
    assert got.stock_id.is_unique
    for sector, g in exp.groupby(exp.sector.fillna("<null>")):
        picked = got[got.sector.fillna("<null>") == sector]
        assert len(picked) == min(20, len(g))
        assert set(picked.stock_id) <= set(g.stock_id)


def components(n_nodes, edges):
    parent = {v: v for v in n_nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in n_nodes}


def test_identity_clusters(spark, ddir):
    from stockyard.sources.tables import Tables
    from stockyard.operators import search
    t = Tables(spark, ddir)
    listed = t.stock_master.filter("index_id in (1, 2)")
    urls = search.resolve_company_url(search.search_terms(listed), search.first_search_hit(t.search_results),
                                      "https://fundamentals.example").toPandas()
    s = pdf(ddir, "stock_master")
    edges = []
    for _, g in s[s.isin_number.notna()].groupby("isin_number"):
        ids = sorted(g.stock_id)
        edges += [(ids[0], x) for x in ids[1:]]
    for _, g in urls[urls.url.notna()].groupby("url"):
        ids = sorted(g.stock_id)
        edges += [(ids[0], x) for x in ids[1:]]
    exp = components(list(s.stock_id), edges)
    got = {r.stock_id: (r.cluster_id, r.cluster_size) for r in companies.company_identity_clusters(spark, ddir).collect()}
    assert {k: v[0] for k, v in got.items()} == exp
    sizes = pd.Series(exp).value_counts()
    assert all(got[k][1] == sizes[exp[k]] for k in exp)


def shingles(text):
    w = text.lower().split()
    return {" ".join(w)} if len(w) < 3 else {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}


def test_near_duplicates(spark, ddir):
    s = pdf(ddir, "stock_master")
    s = s[s.about.notna()]
    sh = {sid: shingles(a) for sid, a in zip(s.stock_id, s.about)}
    ids = sorted(sh)
    truth = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            j = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
            if j >= 0.7:
                truth[(a, b)] = j
    got = {(r.stock_a, r.stock_b): r.est_similarity for r in companies.near_duplicate_descriptions(spark, ddir).collect()}
    must = [p for p, j in truth.items() if j >= 0.9]
    assert sum(p in got for p in must) >= 0.95 * len(must)
    assert set(got) <= set(truth)
    assert all(abs(got[p] - truth[p]) <= 0.1 for p in got)


def test_fact_outliers(spark, ddir):
    long = long_facts(ddir)
    exp = set()
    for (m, y), g in long.groupby(["metric", "year"]):
        med = g.value.median()
        mad = (g.value - med).abs().median()
        if mad > 0:
            z = (g.value - med).abs() / (1.4826 * mad)
            exp |= {(s, y, m) for s, zz in zip(g.stock_id, z) if zz > 5}
    got = {(r.stock_id, r.year, r.metric) for r in reports.fact_outliers(spark, ddir).collect()}
    assert got == exp


def test_resolve_company_url(spark, ddir):
    s = pdf(ddir, "stock_master")
    s = s[(s.index_id == 1) & s.sector.isna()]
    raw = pdf(ddir, "search_results")
    raw["n"] = raw.body.str.len()
    latest = raw.sort_values(["fetched_at", "n", "body"], ascending=False).drop_duplicates("query")

    def parse(body):
        try:
            v = json.loads(body)
        except ValueError:
            return None
        return v if isinstance(v, list) and all(isinstance(x, dict) for x in v) else None

    hits = {}
    for q, b in zip(latest["query"], latest.body):
        v = parse(b)
        key = q.strip()
        cand = (len(v) if v is not None else None, (v[0].get("url") if v else None))
        hits[key] = max(hits.get(key, cand), cand, key=lambda c: (c[0] is not None, c[0] or 0, c[1] or ""))

    def term(x):
        return None if x is None else re.sub(r"(?i)-re[0-9]*$", "", x.strip())

    exp = {}
    for sid, sym, name in zip(s.stock_id, s.symbol, s.name):
        t, nm = term(sym), term(name)
        if t is None or t.strip() not in hits:
            exp[sid] = (None, None, "no_search")
            continue
        n, u = hits[t.strip()]
        if n is None:
            exp[sid] = (None, None, "bad_response")
        elif n > 0:
            exp[sid] = (None, None, "no_url") if u is None else ("https://fundamentals.example" + u, "ticker", None)
        else:
            nn, nu = hits.get(nm.strip(), (None, None)) if nm is not None else (None, None)
            if nn is None or nn == 0:
                exp[sid] = (None, None, "not_found")
            else:
                exp[sid] = (None, None, "no_url") if nu is None else ("https://fundamentals.example" + nu, "name", None)
    got = {r.stock_id: (r.url, r.via, r.reason) for r in stocks.resolve_company_url(spark, ddir).collect()}
    assert got == exp


def test_profiles_agree_with_enriched_master(spark, small_dir):
    # The odd tables hold deliberately inconsistent rows, so only the clean set is compared.
    from pyspark.sql import functions as F
    prof = stocks.company_profile(spark, small_dir).filter("basis = 'consolidated' AND error IS NULL")
    master = spark.read.parquet(os.path.join(small_dir, "stock_master.parquet")).select(
        "stock_id", F.col("sector").alias("ms"), F.col("industry").alias("mi"))
    j = prof.join(master, "stock_id").filter(F.col("ms").isNotNull() & (F.col("ms") != ""))
    assert j.count() > 0
    assert j.filter((F.col("sector") != F.col("ms")) | (F.col("industry") != F.col("mi"))).count() == 0


def test_sales_forecast_matches_least_squares(spark, ddir):
    import numpy as np
    w = pdf(ddir, "yearly_financials").drop_duplicates(["stock_id", "year"])
    # The year of the clock and later ones hold trailing twelve months.
    w = w[w.sales.notna() & (w.year < 2027)]
    got = {r.stock_id: r for r in reports.sales_forecast(spark, ddir).collect()}
    assert set(got) == set(w.stock_id)
    for sid, g in w.groupby("stock_id"):
        last = g.year.max()
        x, y = g.year.to_numpy(float), g.sales.to_numpy(float)
        # polyfit squares its weights; a year counts half as much as one three years later.
        weight = 0.5 ** ((2027 - x) / 3)
        line = np.polyfit(x - 2027, y, 1, w=np.sqrt(weight)) if len(x) > 1 else [0.0, y[0]]
        exp = max(0.0, np.polyval(line, last + 1 - 2027))
        r = got[sid]
        assert r.forecast_year == last + 1 and r.n_years == len(x)
        assert math.isclose(r.sales_forecast, exp, rel_tol=1e-6, abs_tol=1e-6)


def test_listing_lines_match_csv_module(spark, ddir):
    import csv
    lines = pdf(ddir, "listing_lines").drop_duplicates(["file_name", "line_no"])
    exp = {}
    for fname, g in lines.groupby("file_name"):
        g = g.sort_values("line_no")
        head = [h.strip().lower().replace(" ", "_") for h in next(csv.reader([g.line.iloc[0].rstrip("\r")]))]
        need = ["symbol", "name_of_company", "date_of_listing", "isin_number"]
        for no, line in zip(g.line_no.iloc[1:], g.line.iloc[1:]):
            text = line[:-1] if line.endswith("\r") else line
            if not text.strip():
                continue
            fields = [f.strip() for f in next(csv.reader([text]))]
            if any(c not in head for c in need):
                reason = "missing_column"
            elif len(fields) != len(head):
                reason = "bad_shape"
            elif fields[head.index("symbol")] == "":
                reason = "empty_symbol"
            else:
                d = fields[head.index("date_of_listing")]
                try:
                    ok = d == "" or bool(dt.datetime.strptime(d.title(), "%d-%b-%Y"))
                except ValueError:
                    ok = False
                reason = None if ok else "bad_date"
            sym = fields[head.index("symbol")] if reason is None else None
            exp[(fname, no)] = (reason, sym)
    got = {(r.file_name, r.line_no): (r.reason, r.symbol if r.reason is None else None)
           for r in stocks.ingest_listing_files(spark, ddir).collect()}
    assert got == exp


def test_exact_median_with_many_equal_values(spark):
    groups = {"zeros": [0.0] * 500 + [3.0, 4.0], "even": [1.0, 2.0, 2.0, 9.0, 5.0, 7.0], "split": [1.0] * 50 + [2.0] * 50, "odd": [3.0, 1.0, 2.0], "one": [8.0]}
    values = [(name, value) for name, group in groups.items() for value in [*group, None]]
    found = analytics.exact_median(spark.createDataFrame(values, "metric string, value double"), ["metric"], "value")
    assert {r.metric: r.median for r in found.collect()} == {name: statistics.median(group) for name, group in groups.items()}
