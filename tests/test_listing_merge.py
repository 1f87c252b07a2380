import datetime as dt

from pyspark.sql import functions as F

from stockyard.operators import listing, merge

T0 = dt.datetime(2024, 6, 1)

# Made-up listing files for the tests.
FILE_A = [
    "SYMBOL,NAME OF COMPANY, SERIES, DATE OF LISTING, ISIN NUMBER",
    'ACME,"Acme, Ltd",EQ,06-OCT-2008,XX0000000001',
    "ACME,Acme Again Ltd,EQ,07-OCT-2008,XX0000000002",
    "BOLT-RE,Bolt Ltd-RE,BE,15-jan-2024,XX0000000003",
    "NA,North Alloys Ltd,EQ,03-MAY-1995,XX0000000004",
    '  ,"Say ""Hi"" Ltd",EQ,03-MAY-1995,XX5',
    "BADD,Bad Date Ltd,EQ,31-FEB-2020,XX6",
    "SLSH,Slash Ltd,EQ,2020/03/01,XX7",
    "NODT,No Date Ltd,EQ,,XX8",
    "SHORT,Short Ltd,EQ",
    "   ",
    'QUOT,"Say ""Hi"" Ltd",EQ,03-MAY-1995,XX9',
]
FILE_B = ["Symbol,Name of Company,Series,Date of Listing,ISIN Number,Face Value\r", "ZED,Zed Ltd,EQ,01-JAN-2001,XX10,1\r"]
FILE_C = ["SYMBOL,COMPANY,DATE OF LISTING,ISIN NUMBER", "X1,Xone,01-JAN-2001,XX11"]


def lines_df(spark):
    rows = []
    for index_id, name, lines, landed in [(1, "a.csv", FILE_A, T0), (2, "b.csv", FILE_B, T0), (1, "c.csv", FILE_C, T0)]:
        rows += [(index_id, name, i + 1, line, landed) for i, line in enumerate(lines)]
    rows.append(rows[1])  # a repeated copy of one line
    return spark.createDataFrame(rows, "index_id INT, file_name STRING, line_no INT, line STRING, landed_at TIMESTAMP_NTZ")


def test_parse_listing_lines(spark):
    got = {(r.file_name, r.line_no): r for r in listing.parse_listing_lines(lines_df(spark)).collect()}
    assert len(got) == 10 + 1 + 1
    assert got[("a.csv", 2)].name == "Acme, Ltd" and got[("a.csv", 2)].reason is None
    assert got[("a.csv", 2)].date_of_listing == dt.date(2008, 10, 6)
    assert got[("a.csv", 4)].date_of_listing == dt.date(2024, 1, 15)
    assert got[("a.csv", 5)].symbol == "NA"
    assert got[("a.csv", 6)].reason == "empty_symbol"
    assert got[("a.csv", 7)].reason == "bad_date"
    assert got[("a.csv", 8)].reason == "bad_date"
    assert got[("a.csv", 9)].reason is None and got[("a.csv", 9)].date_of_listing is None
    assert got[("a.csv", 10)].reason == "bad_shape"
    assert ("a.csv", 11) not in got
    assert got[("a.csv", 12)].name == 'Say "Hi" Ltd'
    assert got[("b.csv", 2)].isin_number == "XX10" and got[("b.csv", 2)].reason is None
    assert got[("c.csv", 2)].reason == "missing_column"


def test_listing_records_first_wins(spark):
    recs = {r.symbol: r for r in listing.listing_records(listing.parse_listing_lines(lines_df(spark)), 1).collect()}
    assert recs["ACME"].name == "Acme, Ltd" and recs["ACME"].line_no == 2
    assert set(recs) == {"ACME", "BOLT-RE", "NA", "NODT", "QUOT"}


def stocks_df(spark):
    return spark.createDataFrame(
        [(10, 1, "NA", "North Alloys", None, "XX0000000004", "Metals", "Iron", "about"),
         (11, 2, "ZED", "Zed Ltd", None, "XX10", None, None, None)],
        "stock_id BIGINT, index_id INT, symbol STRING, name STRING, date_of_listing DATE, "
        "isin_number STRING, sector STRING, industry STRING, about STRING")


def test_insert_new_stocks_is_idempotent(spark):
    stocks = stocks_df(spark)
    recs = listing.listing_records(listing.parse_listing_lines(lines_df(spark)), 1)
    once = merge.insert_new_stocks(stocks, recs)
    rows = {r.symbol: r for r in once.collect()}
    assert rows["NA"].stock_id == 10 and rows["NA"].name == "North Alloys"
    assert [rows[s].stock_id for s in ["ACME", "BOLT-RE", "NODT", "QUOT"]] == [12, 13, 14, 15]
    assert rows["ACME"].sector is None
    twice = merge.insert_new_stocks(once, recs)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_global_row_number_matches_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 3).alias("g"))
    ranked = merge.global_row_number(df, ["g", "k"], "rn").collect()
    expected = sorted((r.g, r.k) for r in df.collect())
    assert sorted((r.rn, r.g, r.k) for r in ranked) == [(i + 1, g, k) for i, (g, k) in enumerate(expected)]


def test_update_profile_and_pages_and_facts(spark):
    stocks = stocks_df(spark)
    prof = spark.createDataFrame([(10, "", "Iron2", "new"), (99, "X", "Y", "Z")],
                                 "stock_id BIGINT, sector STRING, industry STRING, about STRING")
    upd = {r.stock_id: r for r in merge.update_stock_profile(stocks, prof).collect()}
    assert set(upd) == {10, 11}
    assert (upd[10].sector, upd[10].industry, upd[10].about, upd[10].name) == ("", "Iron2", "new", "North Alloys")
    assert upd[11].sector is None

    snaps = spark.createDataFrame([(10, "<p>a</p>", dt.date(2024, 1, 1)), (11, "<p>b</p>", dt.date(2024, 1, 1))],
                                  "stock_id BIGINT, html STRING, modifiedon DATE")
    new = spark.createDataFrame([(10, "<p>a</p>")], "stock_id BIGINT, html STRING")
    pages = {r.stock_id: r for r in merge.upsert_pages(snaps, new, "2024-06-30 12:00:00").collect()}
    assert pages[10].modifiedon == dt.date(2024, 6, 30) and pages[11].modifiedon == dt.date(2024, 1, 1)

    schema = "stock_id BIGINT, year INT, metric STRING, value DOUBLE, is_filled BOOLEAN, is_ttm BOOLEAN"
    stored = spark.createDataFrame([(1, 2024, "sales", 1.0, None, None), (1, 2024, "roce", 9.0, None, None)], schema)
    fresh = spark.createDataFrame([(1, 2024, "sales", 0.0, True, False)], schema)
    once = merge.upsert_facts(stored, fresh)
    got = {r.metric: (r.value, r.is_filled) for r in once.collect()}
    assert got == {"sales": (0.0, True), "roce": (9.0, None)}
    assert sorted(merge.upsert_facts(once, fresh).collect()) == sorted(once.collect())


def test_file_coverage(spark):
    parsed = listing.parse_listing_lines(lines_df(spark))
    cov = {r.file_name: r for r in listing.file_coverage(parsed, stocks_df(spark)).collect()}
    a = cov["a.csv"]
    assert (a.n_lines, a.n_accepted, a.n_empty_symbol, a.n_bad_date, a.n_bad_shape) == (10, 6, 1, 2, 1)
    # ACME, BOLT-RE, NODT and QUOT are new; NA is already in the stock master.
    assert a.n_new_symbols == 4
    assert cov["c.csv"].n_missing_column == 1
    assert cov["b.csv"].n_new_symbols == 0


def test_pivot_keeps_years_of_unlisted_metrics(spark):
    from stockyard.operators.facts import pivot_fundamentals
    schema = "stock_id BIGINT, year INT, metric STRING, value DOUBLE, is_filled BOOLEAN, is_ttm BOOLEAN"
    facts = spark.createDataFrame([(1, 2024, "sales", 5.0, None, None), (1, 2025, "revenue", 7.0, False, False)], schema)
    rows = {r.year: r for r in pivot_fundamentals(facts).collect()}
    assert rows[2024].sales == 5.0 and rows[2025].sales is None and rows[2025].roce is None
