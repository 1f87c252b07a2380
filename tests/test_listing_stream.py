from stockyard.session import new_output_dir
from stockyard.sources.tables import SCHEMAS
from stockyard.streaming import jobs


def test_listing_file_that_lands_in_parts_gives_every_stock(spark):
    """The listing is made up for the test."""
    import datetime

    header = "SYMBOL,NAME OF COMPANY,DATE OF LISTING,ISIN NUMBER"
    lines = [header, "AA,Alpha,01-JAN-2020,I1", "BB,Beta,02-JAN-2020,I2", ",Nameless,02-JAN-2020,I4", "CC,Gamma,03-JAN-2020,I3"]
    at = datetime.datetime(2027, 1, 1)
    rows = {i: (1, "f.csv", i, line, at) for i, line in enumerate(lines, start=1)}
    landing, out = new_output_dir(spark, "landing"), new_output_dir(spark, "out")
    master = spark.createDataFrame([], SCHEMAS["stock_master"])
    for part, known in (((3, 4), set()), ((1, 2), {"AA", "BB"}), ((5,), {"AA", "BB", "CC"})):
        spark.createDataFrame([rows[i] for i in part], SCHEMAS["listing_lines"]).coalesce(1).write.mode("append").parquet(landing)
        got = jobs.listing_ingest_stream(spark, landing, master, out)
        assert {r.symbol for r in got.collect()} == known
    bad = jobs.StreamPaths(out).log(spark, "quarantine").read().collect()
    assert [(r.line_no, r.reason) for r in bad] == [(4, "empty_symbol")]
