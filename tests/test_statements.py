import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from stockyard.operators import html, responses, statements
from stockyard.plans.fundamentals import analyzed_pages

from .pages import HEAD, full_page, section, shareholding

AS_OF = "2024-06-30 12:00:00"


def pages_df(spark, pages):
    rows = [(sid, basis, doc) for sid, basis, doc in pages]
    return spark.createDataFrame(rows, "stock_id BIGINT, basis STRING, html STRING")


def analyzed(spark, pages, as_of=AS_OF):
    return analyzed_pages(pages_df(spark, pages), as_of)


def test_tree_reader_closes_open_cells():
    root = html.parse_html("<table class='data-table'><thead><tr><th>a<th>b</thead>"
                           "<tbody><tr><td>x<td> y &nbsp;<td><b>1</b>,2<tr><td>z</tbody></table>")
    table = root.find(lambda e: e.tag == "table")
    assert [th.stripped_text() for th in table.find_all(lambda e: e.tag == "th")] == ["a", "b"]
    rows = [[td.stripped_text() for td in tr.find_all(lambda e: e.tag == "td")]
            for tr in table.find_all(lambda e: e.tag == "tr")][1:]
    assert rows == [["x", "y", "1,2"], ["z"]]


def test_fixture_page_facts(spark):
    a = analyzed(spark, [(1, "consolidated", full_page())])
    assert a.select("verdict").first()[0] == "ok"
    facts = statements.page_facts(a).collect()
    got = {(r.year, r.metric): (r.value, r.is_filled, r.is_ttm) for r in facts}
    assert sorted({y for y, _ in got}) == [2022, 2023, 2024, 2025]
    assert got[(2022, "sales")] == (0.0, True, False)
    assert got[(2023, "sales")] == (1000.0, False, False)
    assert got[(2025, "sales")] == (1250.0, False, True)
    assert got[(2024, "opm")] == (0.0, True, False)
    assert got[(2025, "opm")] == (-3.0, False, True)
    assert got[(2022, "total_assets")] == (400.0, False, False)
    assert got[(2023, "net_cash_flow")] == (-5.0, False, False)
    assert got[(2024, "roce")] == (11.0, False, False)
    assert got[(2024, "no_of_shareholders")] == (123456.0, False, False)
    assert got[(2025, "total_assets")] == (0.0, True, False)
    assert len(got) == 4 * 6


def header_case(spark, headers, as_of="2024-06-30 12:00:00"):
    page = full_page(profit=(headers, [["Sales", "1", "2", "3"]]))
    a = analyzed(spark, [(1, "consolidated", page)], as_of)
    doubt = statements.section_doubt(a).filter(F.col("section") == "profit-loss").first()
    cells = statements.cells_by_period(a).filter(F.col("section") == "profit-loss").collect()
    return doubt.doubtful, {r.year: r.value for r in cells}


def test_header_cases(spark):
    assert header_case(spark, ["Mar 2022", "Mar 2023", "TTM"]) == (False, {2022: 1.0, 2023: 2.0, 2024: 3.0})
    assert header_case(spark, ["Mar 2021", "Mar 2022", "TTM"]) == (True, {2021: 1.0, 2022: 2.0, 2023: 3.0})
    assert header_case(spark, ["Mar 2024", "TTM"]) == (True, {2024: 1.0, 2025: 2.0})
    assert header_case(spark, ["Mar 2023", "Mar 2024", "Jun 2024"]) == (False, {2023: 1.0, 2024: 3.0})
    assert header_case(spark, ["Mar 2022", "Mar 202315m", "Mar 2024"]) == (False, {2022: 1.0, 2024: 3.0})


def test_period_headers_and_ttm_without_years(spark):
    page = full_page(profit=(["TTM", "ttm"], [["Sales", "1", "2"]]))
    a = analyzed(spark, [(1, "consolidated", page)])
    ph = statements.period_headers(a).filter(F.col("section") == "profit-loss").orderBy("position").collect()
    assert [(r.position, r.header, r.year, r.is_ttm, r.kept) for r in ph] == [
        (0, "", None, False, False), (1, "TTM", None, True, False), (2, "ttm", None, False, False)]
    d = statements.section_doubt(a).filter(F.col("section") == "profit-loss").first()
    assert d.n_years == 0 and d.doubtful


def test_verdict_order_and_errors(spark):
    stale_profit = (["Mar 2020", "Mar 2021"], [["Sales", "1", "2"]])
    pages = [
        (1, "consolidated", full_page(profit=stale_profit, ratios="omit")),
        (2, "consolidated", full_page(share="omit")),
        (3, "consolidated", full_page(cash=(["Mar 2023", "Mar 2024"], [["Net Cash Flow", "(5)", "8"]]))),
        (4, "consolidated", full_page(cash=(["Mar 2023", "Mar 2024"], [["Net Cash Flow", "5"]]))),
        (5, "consolidated", HEAD + section("profit-loss", ["Mar 2023", "Mar 2024"], [["Sales", "1", "2"]])
         + '<section id="balance-sheet"><p>none</p></section>'),
        (6, "consolidated", full_page(share=(["Mar 2010"], [["Promoters", "1"]]))),
        (7, "consolidated", full_page().replace('id="yearly-shp"', 'id="quarterly-shp"')),
    ]
    v = {r.stock_id: (r.verdict, r.failing_section) for r in statements.page_verdicts(analyzed(spark, pages)).collect()}
    assert v[1] == ("doubtful", "profit-loss")
    assert v[2] == ("missing_section", "shareholding")
    assert v[3] == ("bad_number", "cash-flow")
    assert v[4] == ("short_row", "cash-flow")
    assert v[5] == ("missing_table", "balance-sheet")
    assert v[6] == ("ok", None)
    assert v[7] == ("missing_tab", "shareholding")


def test_label_problems(spark):
    blank = full_page(ratios=(["Mar 2023", "Mar 2024"], [["", "1", "2"]]))
    repeated = full_page(ratios=(["Mar 2023", "Mar 2024"], [["Revenue", "1", "2"]]))
    a = statements.with_spine(statements.analyze_sections(
        html.parse_statement_pages(pages_df(spark, [(1, "c", blank), (2, "c", repeated)]), ["stock_id", "basis"]),
        AS_OF))
    probs = {r.stock_id: r.label_problem for r in a.select("stock_id", "label_problem").collect()}
    assert probs == {1: "blank_label", 2: "repeated_label"}
    assert statements.page_facts(a).count() == 0


def test_choose_basis(spark):
    doubtful = full_page(profit=(["Mar 2020", "Mar 2021"], [["Sales", "1", "2"]]))
    ok = full_page()
    t0 = dt.datetime(2024, 6, 1)
    rows = [
        (1, "consolidated", 200, ok), (1, "standalone", 200, ok),
        (2, "consolidated", 200, doubtful), (2, "standalone", 200, ok),
        (3, "consolidated", 200, doubtful), (3, "standalone", 200, doubtful),
        (4, "consolidated", 404, None), (4, "standalone", 200, ok),
        (5, "consolidated", 200, full_page(share="omit")), (5, "standalone", 200, ok),
        (6, "consolidated", 200, ""),
        (8, "consolidated", 200, doubtful), (8, "standalone", 500, None),
    ]
    resp = spark.createDataFrame(
        [(s, b, f"u{s}{b}", st, h, t0, t0) for s, b, st, h in rows],
        "stock_id BIGINT, basis STRING, url STRING, status INT, html STRING, "
        "fetched_at TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ")
    current = responses.current_responses(resp)
    verdicts = statements.page_verdicts(analyzed_pages(current.filter("usable"), AS_OF))
    stale = spark.createDataFrame([(i,) for i in range(1, 9)], "stock_id BIGINT")
    got = {r.stock_id: (r.basis, r.reason) for r in responses.choose_basis(stale, current, verdicts).collect()}
    assert got == {
        1: ("consolidated", None), 2: ("standalone", None), 3: (None, "still_doubtful"),
        4: (None, "not_200"), 5: (None, "missing_section"), 6: (None, "empty_page"),
        7: (None, "no_response"), 8: (None, "still_doubtful"),
    }


def test_profile_extraction(spark):
    short = HEAD.replace("Sector:  Metals  Industry:  Iron Goods", "Sector:  Metals")
    no_nse = HEAD.replace('<a href="https://nse.example/ACME">NSE</a>', "")
    df = pages_df(spark, [(1, "c", HEAD), (2, "c", short), (3, "c", no_nse), (4, "c", "<p>nothing</p>")])
    got = {r.stock_id: r for r in html.company_profiles(df, ["stock_id", "basis"]).collect()}
    p = got[1]
    assert (p.name, p.about, p.link, p.bse_link, p.nse_link, p.sector, p.industry, p.error) == (
        "Acme Ltd", "Makes anvils & hammers.", "https://acme.example", "https://bse.example/1",
        "https://nse.example/ACME", "Metals", "Iron Goods", None)
    assert got[2].error == "short_sector" and got[2].name is None
    assert got[3].nse_link == "" and got[3].error is None
    assert got[4].error == "name"


def test_parse_real_pages_once(spark, small_dir):
    from stockyard.sources.tables import Tables
    current = responses.current_responses(Tables(spark, small_dir).fetch_responses).filter("usable")
    parsed = html.parse_statement_pages(current, ["stock_id", "basis"])
    assert parsed.count() == current.count()
    assert parsed.filter(F.size("sections") != 5).count() == 0
    assert "html" not in parsed.columns
    judged = statements.with_spine(statements.analyze_sections(parsed, "2027-01-06 12:00:00"))
    facts = statements.page_facts(judged.filter(F.col("verdict") == "ok"))
    assert facts.count() > 0
    assert facts.filter(F.col("value").isNull()).count() == 0


def test_pages_are_read_a_few_at_a_time():
    """The first results leave a task before a large batch is read to its end."""
    page = '<section id="ratios"><table class="data-table"><tbody><tr><td>ROCE</td><td>1</td></tr></tbody></table></section>'
    batch = pa.record_batch({"stock_id": list(range(1000)), "html": [page] * 1000})
    for read in (html._sections_batches([batch], ["stock_id"], html.SECTIONS), html._profile_batches([batch], ["stock_id"])):
        parts = list(read)
        assert max(part.num_rows for part in parts) <= 100
        assert [i for part in parts for i in part["stock_id"].to_pylist()] == list(range(1000))


def test_doubt_is_told_from_headers_alone(spark):
    parsed = html.parse_statement_pages(pages_df(spark, [(1, "consolidated", full_page()), (2, "standalone", "<p>no tables</p>")]), statements.PAGE_KEYS)
    periods = statements.analyze_periods(parsed, AS_OF)
    told, whole = (sorted(map(tuple, statements.section_doubt(df).collect())) for df in (periods, statements.analyze_sections(parsed, AS_OF)))
    assert told and told == whole
    assert "bad_number" not in periods.schema.simpleString()
